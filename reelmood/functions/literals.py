"""Python values as SQL literals, for expressions that embed a small table or a fitted model."""

from collections.abc import Iterable


def sql_string(value: str) -> str:
    """Return an escaped, quoted SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def sql_doubles(values: Iterable[float]) -> str:
    """Return a SQL ``array<double>`` literal."""
    return f"array({', '.join(map(sql_double, values))})"


def sql_is_in(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for a string expression, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(sql_string, sorted(values)))
    return f"({expression} IN ({in_list}))" if in_list else "false"

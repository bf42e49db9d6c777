"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the Monday that starts a timestamp column's UTC week."""
    return F.next_day(F.date_sub(utc_date(timestamp_col), 7), "Monday")


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp column's UTC month."""
    return F.trunc(utc_date(timestamp_col), "month")

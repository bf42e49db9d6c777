"""Broadcast, salted and as-of joins for large tables and skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

# Broadcast limits on row count and on total bytes in variable-width columns. Together they keep
# the hash table to tens of megabytes.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)

# A key with at least HOT_KEY_ROWS rows is hot and is salted across HOT_KEY_SALTS tasks. No key
# outside the top thousand can hold more than a thousandth of the rows.
HOT_KEY_ROWS = 10_000
HOT_KEY_SALTS = 256
MAX_HOT_KEYS = 1_000

_AS_OF_PERIOD_SECONDS = 7 * 24 * 3600


def has_at_most_rows(rows: DataFrame, limit: int) -> bool:
    """Return whether there are at most ``limit`` rows, reading only up to ``limit + 1``."""
    return rows.select().offset(limit).isEmpty()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the row count and variable-width bytes are within the broadcast limits."""
    var_width_cols = [
        f.name for f in rows.schema if not isinstance(f.dataType, _FIXED_WIDTH)
    ]
    if not var_width_cols:
        return has_at_most_rows(rows, BROADCAST_ROWS)
    size_exprs = (
        f"coalesce(sum(octet_length(string(`{name}`))), 0)" for name in var_width_cols
    )
    row_count, *column_bytes = rows.selectExpr("count(*)", *size_exprs).first()
    return row_count <= BROADCAST_ROWS and sum(column_bytes) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is within the row and byte limits.

    A larger DataFrame is returned without the hint and uses a shuffle join. ``bounded_by`` is an
    optional DataFrame to check instead, one that is cheaper to measure and at least as large.
    """
    measured_df = df if bounded_by is None else bounded_by
    return F.broadcast(df) if fits_broadcast(measured_df) else df


class Dimension(NamedTuple):
    """A dimension table that does not grow with the fact table, such as a lexicon or a registry.

    Fact rows are skewed towards a few keys. A small dimension is broadcast. A larger one is
    replicated once per salt, which spreads every key across many tasks without hot key detection.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, bounded_by: DataFrame | None = None) -> Self:
        """Create a dimension, checking the size of ``rows`` as :func:`broadcast_if_small` does."""
        return cls(rows, fits_broadcast(rows if bounded_by is None else bounded_by))

    def renamed(self, *names: str) -> Self:
        """Return a copy with renamed columns, so the dimension can be joined again."""
        return self._replace(rows=self.rows.toDF(*names))

    def join_to(
        self,
        facts: DataFrame,
        on: list[str] | Column,
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Left- or inner-join ``facts``. The ``spread_by`` columns should have high cardinality."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), on, how)
        salts = min(
            HOT_KEY_SALTS,
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        salted_df = facts.withColumn("salt", F.pmod(F.hash(*spread_by), F.lit(salts)))
        replicas = self.rows.withColumn(
            "salt", F.expr(f"explode(sequence(0, {salts - 1}))")
        )
        if isinstance(on, list):
            return salted_df.join(replicas, [*on, "salt"], how).drop("salt")
        replicas = replicas.withColumnRenamed("salt", "copy_no")
        return salted_df.join(replicas, on & F.expr("salt = copy_no"), how).drop(
            "salt", "copy_no"
        )


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list[int]:
    """Return the values of ``key`` that are frequent enough to need salting in a join."""
    counts = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .filter(f"count >= {min_rows}")
    )
    return sorted(
        row[key] for row in counts.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    )


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: Sequence[int],
    how: str = "left",
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """Left- or inner-join ``facts`` to a ``dimension`` that has one row per integer key.

    Fact rows with a hot or null join key are salted across ``salts`` tasks by hashing
    ``spread_by``. Only the dimension rows for hot keys are replicated.
    """
    is_hot = (
        f"{key} IN ({', '.join(f'{int(k)}L' for k in hot_keys)})"
        if hot_keys
        else "false"
    )
    fact_salt = (
        f"IF({key} IS NULL OR {is_hot}, pmod(hash({spread_by}), {salts}), 0) AS salt"
    )
    dim_salts = f"explode(sequence(0, IF({is_hot}, {salts - 1}, 0))) AS salt"
    salted_df = facts.selectExpr("*", fact_salt)
    return salted_df.join(
        dimension.selectExpr("*", dim_salts), [key, "salt"], how
    ).drop("salt")


def as_of_lookup(
    events: DataFrame, changes: DataFrame, key: str, event_time: str, name: str
) -> DataFrame:
    """Add column ``name`` with the setting in effect for each event's key as of ``event_time``.

    ``changes`` has the key, ``change_id``, ``changed_at`` and ``setting``. The change with the
    highest ``change_id`` at or before the event is used; if there is none, the result is null.

    The history is converted to validity intervals, each exploded to one row per week it overlaps.
    This allows an equi-join that compares an event only with the intervals in its own week. Events
    after the last change are looked up in that change's week.
    """

    def period_sql(timestamp_col: str) -> str:
        return f"floor(unix_seconds({timestamp_col}) / {_AS_OF_PERIOD_SECONDS})"

    change_count, first_period, last_period = changes.selectExpr(
        "count(*)",
        *(f"coalesce({agg}({period_sql('changed_at')}), 0)" for agg in ("min", "max")),
    ).first()
    window = Window.partitionBy(key).orderBy("changed_at", "change_id")
    intervals = changes.select(
        F.col(key).alias("setting_key"),
        F.max_by("setting", "change_id").over(window).alias(name),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(window).alias("valid_to"),
    )
    periods = f"sequence({period_sql('valid_from')}, coalesce({period_sql('valid_to')}, {last_period}))"
    condition = F.expr(
        f"{key} = setting_key AND least({period_sql(event_time)}, {last_period}) = valid_period "
        f"AND valid_from <= {event_time} AND (valid_to IS NULL OR {event_time} < valid_to)"
    )
    binned_df = intervals.selectExpr("*", f"explode({periods}) AS valid_period")
    is_small = change_count * (last_period - first_period + 1) <= BROADCAST_ROWS
    joined_df = Dimension(binned_df, is_small).join_to(
        events, condition, spread_by=events.columns
    )
    return joined_df.select(*events.columns, name)

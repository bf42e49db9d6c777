"""Running totals and running min/max over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.workspace import materialize


def with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition by ``group_cols`` and ``order_col``, adding the partition id as ``band``.

    Range boundaries are sampled, so the result is materialized to keep the buckets stable.
    """
    partitioned_df = df.repartitionByRange(*group_cols, order_col)
    return materialize(
        partitioned_df.withColumn("band", F.spark_partition_id()), "bands"
    )


def with_preceding_extreme(
    bucketed_df: DataFrame,
    group_col: str,
    order_col: str,
    agg_func: str,
    value_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``<agg_func>_<value_col>``: the 'min' or 'max' over the group's preceding rows, or null.

    ``bucketed_df`` must be the output of :func:`with_range_buckets`, or a subset of it.
    """
    frame = f"{'DESC' if descending else 'ASC'} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    agg_expr = f"{agg_func}({value_col})"
    bucket_agg_df = bucketed_df.groupBy(group_col, "band").agg(
        F.expr(f"{agg_expr} AS {value_col}")
    )
    bucket_agg_df = bucket_agg_df.selectExpr(
        group_col,
        "band",
        f"{agg_expr} OVER (PARTITION BY {group_col} ORDER BY band {frame}) AS carried",
    )
    in_bucket_expr = (
        f"{agg_expr} OVER (PARTITION BY {group_col}, band ORDER BY {order_col} {frame})"
    )
    return bucketed_df.join(bucket_agg_df, [group_col, "band"]).selectExpr(
        *bucketed_df.columns,
        f"array_{agg_func}(array(carried, {in_bucket_expr})) AS {agg_func}_{value_col}",
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum ``<col>_so_far`` and group sum ``<col>_total`` per value column.

    ``df`` must have one row per group and ``order_col`` value, none of them null. Running sums are
    computed within each range bucket, then offset by the totals of the preceding buckets.
    """
    bucketed_df = with_range_buckets(df, group_cols, order_col)
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    subtotals_df = bucketed_df.groupBy(*group_cols, "band").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = subtotals_df.selectExpr(
        *group_cols,
        "band",
        *(
            f"sum({name}) OVER ({partition_by} ORDER BY band) - {name} {name}_before"
            for name in value_cols
        ),
        *(f"sum({name}) OVER ({partition_by}) AS {name}_total" for name in value_cols),
    )
    bucket_window = (
        f"OVER ({partition_by}, band ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    )
    return bucketed_df.join(offsets_df, [*group_cols, "band"]).selectExpr(
        *df.columns,
        *(
            f"{name}_before + sum({name}) {bucket_window} AS {name}_so_far"
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by``, ranked in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )

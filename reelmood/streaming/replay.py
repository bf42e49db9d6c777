"""Replay a stored table as a stream, to backfill a streaming job or test it on historical data."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.files import resolve_hadoop_path
from reelmood.sources.inputs import input_path, read_input
from reelmood.streaming.runner import BATCH_BYTES, read_file_stream
from reelmood.workspace import new_scratch_path

# On-disk bytes shuffled per task. The data is several times larger once decompressed.
_FILE_BYTES = 32 << 20


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream all rows of an input table in micro-batches, unchanged and in no particular order.

    Produces about ``num_batches`` batches, or more if needed to respect the batch size limit. A
    table with enough files is streamed in place. Otherwise it is first copied into more files.
    """
    path = input_path(data_dir, table)
    if len(_list_data_files(spark, path)) < num_batches:
        df = read_input(spark, data_dir, table)
        path = new_scratch_path(spark, "arrivals")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
    batch_bytes = min(
        BATCH_BYTES, math.ceil(_get_size_bytes(spark, path) / num_batches)
    )
    return read_file_stream(spark, path, table, batch_bytes)


def replay_in_order(
    spark: SparkSession, data_dir: str, table: str, periods: int
) -> DataFrame:
    """Like :func:`replay`, but ordered by ``periods`` equal intervals of ``received_at``.

    Each period is one micro-batch, or several if the largest period does not fit in one. The
    largest period also sets the number of write tasks per period, so bursts do not cause skew.
    """
    df = read_input(spark, data_dir, table)
    size_bytes = _get_size_bytes(spark, input_path(data_dir, table))
    arrival_expr = "unix_seconds(received_at)"
    min_ts, max_ts = df.selectExpr(
        f"nvl(min({arrival_expr}), 0)", f"nvl(max({arrival_expr}), 0)"
    ).first()
    period_expr = f"({arrival_expr} - ({min_ts})) * {periods} DIV {max_ts - min_ts + 1}"
    counts = dict(
        df.selectExpr(f"{period_expr} AS period").groupBy("period").count().collect()
    )
    max_period_share = max(counts.values()) / sum(counts.values()) if counts else 0
    min_files = max(1, math.ceil(size_bytes * max_period_share / _FILE_BYTES))
    batches_per_period = math.ceil(min_files / (BATCH_BYTES // _FILE_BYTES))
    files_per_batch = math.ceil(min_files / batches_per_period)
    files_per_period = batches_per_period * files_per_batch
    # Hash the row's file position rather than its values, so duplicates spread across buckets.
    bucket_expr = (
        f"pmod(hash(_metadata.file_path, _metadata.row_index), {files_per_period})"
    )
    bucketed_df = df.selectExpr(
        "*", f"INT({period_expr} * {files_per_period} + {bucket_expr}) AS file_no"
    )
    path = new_scratch_path(spark, "arrivals")
    bucketed_df.repartitionById(periods * files_per_period, "file_no").drop(
        "file_no"
    ).write.parquet(path)

    partition_ids = [
        n * files_per_period + bucket
        for n in sorted(counts)
        for bucket in range(files_per_period)
    ]
    _write_ordered_files(df, path, partition_ids)
    return read_file_stream(spark, path, table, files_per_batch=files_per_batch)


def _write_ordered_files(
    df: DataFrame, directory: str, partition_ids: list[int]
) -> None:
    """Ensure each partition has a file, and set modification times in ``partition_ids`` order.

    The file source reads the oldest files first, a fixed number per batch. Partitions that wrote no
    file get an empty placeholder, since a sparse period would otherwise share a batch with the next.
    """
    spark = df.sparkSession
    fs, root = resolve_hadoop_path(spark, directory)
    written_paths = (status.getPath() for status in _list_data_files(spark, directory))
    paths = {int(path.getName().split("-")[1]): path for path in written_paths}
    if missing_ids := set(partition_ids) - set(paths):
        placeholder_dir = new_scratch_path(spark, "no_arrivals")
        df.limit(0).write.parquet(placeholder_dir)
        empty_file = _list_data_files(spark, placeholder_dir)[0].getPath()
        copy = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
        for partition_id in missing_ids:
            paths[partition_id] = root.suffix(f"/part-{partition_id:05}-empty.parquet")
            copy(fs, empty_file, fs, paths[partition_id], False, fs.getConf())
    now = int(time.time())
    for age_seconds, partition_id in enumerate(reversed(partition_ids)):
        fs.setTimes(paths[partition_id], 1000 * (now - age_seconds), -1)


def _list_data_files(spark: SparkSession, directory: str):
    fs, root = resolve_hadoop_path(spark, directory)
    return fs.globStatus(root.suffix("/*.parquet"))


def _get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, root = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(root).getLength()

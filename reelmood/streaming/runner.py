"""Helpers to read file streams, deduplicate them and run a handler on each micro-batch."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmood.sources.inputs import SCHEMAS
from reelmood.workspace import session_settings

# Jobs cache each micro-batch, so limit the batch size when processing a backlog.
BATCH_BYTES = 32 << 30

# Without a watermark, state grows with the number of distinct ids. RocksDB keeps it on disk rather
# than on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state partitioning settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the query
            processes all available data and then stops.
        partitions: Number of state store partitions, fixed when the query first starts. Defaults
            to the session's number of shuffle partitions.
    """

    interval: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = StreamConfig()


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str,
    batch_bytes: int = BATCH_BYTES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of an input table.

    Batches are limited by ``files_per_batch`` if given. Otherwise each batch holds as many files as
    fit in ``batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer ``key``, assuming rows with the same key are identical.

    Streaming deduplication has no map-side step and would send all duplicates of a row to one task,
    so duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    location: str,
    config: StreamConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handle_batch`` on each micro-batch. The last batch may be reprocessed on restart."""
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(config.partitions)}
        if config.partitions
        else {}
    )
    # The query copies the session's settings when it starts.
    with session_settings(stream_df.sparkSession, _STATE_SETTINGS | shuffle_settings):
        return writer.trigger(**trigger).start()

"""Size-balanced sharding using fixed virtual slots and a persisted, versioned slot-to-shard map.

Records are hashed into a fixed number of slots. Only per-slot byte totals are collected to the
driver to assign slots to shards. Rebalancing updates that map, so only a few whole slots move.

All record-level processing uses built-in Spark expressions.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.llm.frames import lookup, unique_column_name
from reelmood.operators.joins import broadcast_if_small
from reelmood.sources.files import CommitLog
from reelmood.workspace import materialize

VIRTUAL_SLOTS = 4096

# Each shard is split into this many buckets so its rows can be numbered in parallel.
_BUCKETS_PER_SHARD = 1024


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``shard_of`` has an entry for every virtual slot.

    A record's slot is a hash of its text, so identical texts share a shard. ``crowded`` lists skewed
    slots that would exceed the target shard size. Their records are salted with the document id and
    rehashed across all slots.
    """

    version: int
    shards: int
    shard_of: list[int]
    crowded: list[int]
    moved_bytes: int


class SlotMapStore:
    """Versioned slot map storage in a directory on any Spark-accessible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._journal = CommitLog(spark, location)

    def latest(self) -> SlotMap | None:
        """Return the latest map, or None if no version has been committed."""
        entry = self._journal.latest()
        return entry and SlotMap(**entry)

    def rebalance(
        self,
        sized_df: DataFrame,
        num_shards: int,
        num_slots: int = VIRTUAL_SLOTS,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Compute and commit the next map version from the output of :func:`with_sizes`.

        The first version fixes ``num_slots``. Later versions move slots only until shard sizes
        differ by at most ``tolerance`` times the target size, or no move improves the balance.
        Ties go to the lower slot and shard. For empty input, slots are assigned round-robin.
        """
        previous = self.latest()
        num_slots = len(previous.shard_of) if previous else num_slots
        if not 1 <= num_shards <= num_slots:
            raise ValueError(f"the number of shards must be from 1 to {num_slots}")
        skewed_slots = previous.crowded if previous else []
        slot_sizes = _bytes_per_slot(sized_df, num_slots, [])
        target_size = sum(slot_sizes) / num_shards
        skewed_slots = sorted(
            {
                *skewed_slots,
                *(slot for slot, size in enumerate(slot_sizes) if size > target_size),
            }
        )
        if skewed_slots:
            slot_sizes = _bytes_per_slot(sized_df, num_slots, skewed_slots)
        old_shard_of = previous.shard_of if previous else [num_shards] * num_slots
        shard_of = _rebalance_slots(
            slot_sizes, old_shard_of, num_shards, tolerance * target_size
        )
        moved_bytes = sum(
            size
            for size, old, new in zip(slot_sizes, old_shard_of, shard_of)
            if previous and old != new
        )
        new_map = SlotMap(
            previous.version + 1 if previous else 1,
            num_shards,
            shard_of,
            skewed_slots,
            moved_bytes,
        )
        self._journal.append(asdict(new_map))
        return new_map


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 byte length of the text plus 8 for the id) and ``text_hash``.

    Null text is treated as empty. Downstream steps do not need the text column.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("bigint") + 8
    return docs.withColumns({"size": size, "text_hash": F.xxhash64(text)})


def assign_shards(sized_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to the output of :func:`with_sizes`, without a shuffle.

    Every row gets a shard, regardless of size or a null id. Duplicate rows get the same shard.
    """
    slot = _virtual_slot(len(slot_map.shard_of), slot_map.crowded)
    shard = _array_literal(slot_map.shard_of, "int")[F.col("virtual_slot")]
    return sized_df.withColumn("virtual_slot", slot).withColumn("shard", shard)


def number_rows(sharded_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Number the rows of each ``shard`` consecutively from 0, in deterministic pseudo-random order.

    To avoid sorting a whole shard in one task, rows are hashed into buckets. Each bucket is numbered
    independently and offset by the row count of the preceding buckets. Duplicate rows get
    consecutive numbers.
    """
    bucket_col = unique_column_name(sharded_df, "lane")
    offset_col = unique_column_name(sharded_df, "lane_start")
    bucketed_df = sharded_df.withColumn(
        bucket_col,
        F.expr(
            f"bigint(shard) * {_BUCKETS_PER_SHARD} + pmod(xxhash64(doc_id, text_hash), {_BUCKETS_PER_SHARD})"
        ),
    )
    counts = bucketed_df.groupBy("shard", F.col(bucket_col).alias("key")).count()
    offset_expr = "sum(count) OVER (PARTITION BY shard ORDER BY key) - count AS value"
    offsets = broadcast_if_small(
        materialize(counts.selectExpr("key", offset_expr), "lanes")
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy("doc_id", "text_hash")
    )
    bucketed_df = lookup(bucketed_df, F.col(bucket_col), offsets, offset_col)
    return bucketed_df.withColumn(
        output_col, F.col(offset_col) + row_in_bucket - 1
    ).drop(bucket_col, offset_col)


def write_shards(docs: DataFrame, slot_map: SlotMap, location: str) -> None:
    """Write ``docs`` as Parquet, partitioned by shard, to a new directory for the map's version."""
    sharded_df = assign_shards(with_sizes(docs), slot_map).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(
        f"{location}/version={slot_map.version}"
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array expression that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _virtual_slot(num_slots: int, skewed_slots: Sequence[int]) -> Column:
    text_slot = F.pmod(F.col("text_hash"), F.lit(num_slots)).cast("int")
    salted_slot = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(num_slots)).cast(
        "int"
    )
    return F.when(text_slot.isin(skewed_slots), salted_slot).otherwise(text_slot)


def _bytes_per_slot(
    sized_df: DataFrame, num_slots: int, skewed_slots: Sequence[int]
) -> list[int]:
    totals = dict(
        sized_df.groupBy(_virtual_slot(num_slots, skewed_slots))
        .agg(F.sum("size"))
        .collect()
    )
    return [totals.get(slot, 0) for slot in range(num_slots)]


def _rebalance_slots(
    slot_sizes: list[int], old_shard_of: list[int], num_shards: int, max_gap: float
) -> list[int]:
    """Greedily rebalance a slot assignment. A shard number >= ``num_shards`` means unassigned."""
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    for slot, shard in enumerate(old_shard_of):
        if shard < num_shards:
            slots_by_shard[shard].add(slot)
    loads = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]

    # Place unassigned slots on the least-loaded shard, largest first; empty slots go round-robin.
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    unassigned = (
        slot for slot, shard in enumerate(old_shard_of) if shard >= num_shards
    )
    for slot in sorted(unassigned, key=lambda slot: -slot_sizes[slot]):
        shard = load_heap[0][1] if slot_sizes[slot] else slot % num_shards
        slots_by_shard[shard].add(slot)
        if slot_sizes[slot]:
            loads[shard] += slot_sizes[slot]
            heapq.heapreplace(load_heap, (loads[shard], shard))

    while (gap := max(loads) - min(loads)) > max_gap:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        movable = [
            slot for slot in slots_by_shard[source] if 0 < slot_sizes[slot] < gap
        ]
        if not movable:
            break
        surplus = min(gap / 2, loads[source] - sum(loads) / num_shards)
        slot = min(movable, key=lambda slot: (abs(slot_sizes[slot] - surplus), slot))
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]

    shard_of = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_of[slot] for slot in range(len(slot_sizes))]

"""Test shard balance, contiguous row numbering and rebalancing with minimal data movement."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from reelmood.llm.queries import document_shards
from reelmood.llm.sharding import (
    SlotMapStore,
    assign_shards,
    number_rows,
    with_sizes,
    write_shards,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import get_physical_plan, tuples


def get_shard_sizes(sharded_df) -> list[int]:
    return [total for _, total in tuples(sharded_df.groupBy("shard").sum("size"))]


def assert_contiguous_positions(df, column: str) -> None:
    positions = tuples(df, "shard", column)
    counts = sorted(Counter(shard for shard, _ in positions).items())
    assert positions == [(shard, n) for shard, count in counts for n in range(count)]


@pytest.fixture
def records(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id", "id || repeat('é', id % 97) AS text"
    )


def test_query_balances_bytes_and_colocates_identical_texts(spark, sample_dir):
    result = document_shards(spark, sample_dir)
    docs = support.stored(sample_dir, "documents")
    encoded_docs = sorted((doc["doc_id"], doc["text"].encode()) for doc in docs)
    assert tuples(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    shard_sizes = get_shard_sizes(result)
    shards_by_checksum = defaultdict(set)
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.01 * min(shard_sizes)
    for checksum, shard in tuples(result, "text_crc32", "shard"):
        shards_by_checksum[checksum].add(shard)
    assert set(map(len, shards_by_checksum.values())) == {1}
    assert_contiguous_positions(result, "slot")
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_physical_plan(result)
    )


def test_rebalance_minimizes_data_movement(spark, records, tmp_path):
    sized_df, previous = with_sizes(records), None
    for version, (num_shards, min_moved_fraction) in enumerate(
        [(8, 0), (8, 0), (10, 0.2), (9, 0.1)], start=1
    ):
        slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(sized_df, num_shards)
        assert slot_map == SlotMapStore(spark, str(tmp_path)).latest()
        sharded_df = assign_shards(sized_df, slot_map)
        shard_sizes, current = get_shard_sizes(sharded_df), tuples(
            sharded_df, "doc_id", "size", "shard"
        )
        assert (slot_map.version, len(shard_sizes)) == (version, num_shards)
        assert max(shard_sizes) < 1.02 * min(shard_sizes)
        moved_bytes = sum(
            new[1] for old, new in zip(previous or current, current) if old != new
        )
        assert (
            moved_bytes
            == slot_map.moved_bytes
            <= 1.1 * min_moved_fraction * sum(shard_sizes)
        )
        previous = current


def test_heavily_duplicated_text_is_spread_across_shards(spark, records, tmp_path):
    text_expr = "IF(doc_id % 3 = 0, repeat('x', 99), text) AS text"
    sized_df = with_sizes(records.selectExpr("doc_id", text_expr))
    shard_sizes = get_shard_sizes(
        assign_shards(
            sized_df, SlotMapStore(spark, str(tmp_path)).rebalance(sized_df, 24)
        )
    )
    assert max(shard_sizes) < 1.02 * min(shard_sizes)


def test_edge_case_rows_round_trip(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    slot_map = SlotMapStore(spark, f"{tmp_path}/map").rebalance(with_sizes(docs), 3)
    numbered_df = number_rows(assign_shards(with_sizes(docs), slot_map))
    assert tuples(numbered_df, "size") == sorted(
        (len((r[1] or "").encode()) + 8,) for r in EDGE_CASE_ROWS
    )
    assert_contiguous_positions(numbered_df, "position")
    support.assert_extra_columns_preserved(numbered_df, "size", "shard", "text_hash")
    write_shards(docs, slot_map, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards/version=1")
    assert tuples(written_df, "doc_id", "text", "shard") == tuples(
        numbered_df, "doc_id", "text", "shard"
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark, tmp_path):
    sized_df = with_sizes(make_edge_case_documents(spark, []))
    store = SlotMapStore(spark, str(tmp_path))
    slot_map = store.rebalance(sized_df, 4)
    assert set(Counter(slot_map.shard_of).values()) == {1024}
    assert number_rows(assign_shards(sized_df, slot_map)).count() == 0
    with pytest.raises(ValueError):
        store.rebalance(sized_df, 0)

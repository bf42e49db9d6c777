"""Tests for table storage: atomic writes, order-independent merges, and compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelmood.errors import (
    ConcurrentWriteError,
    KeyViolationError,
    ReelmoodError,
    TableNotFoundError,
)
from reelmood.sources import tables
from reelmood.sources.files import CommitLog
from reelmood.sources.tables import KeyedTable, StoredTable, AggregateTable
from reelmood.workspace import (
    materialize,
    session_settings,
    get_shared_root,
    create_small_df,
)
from tests.support import tuples


@pytest.fixture
def changes(spark):
    schema = "id bigint, value string, _revision int, _removed boolean"
    return lambda *rows: create_small_df(
        spark, [(*row, row[1] is None) for row in rows], schema
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["id"])


def test_reading_missing_table_raises(keyed):
    assert not keyed.exists()
    with pytest.raises(TableNotFoundError):
        keyed.read()


def test_replace_is_atomic_and_retains_old_snapshots(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2), source="first")
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert (tuples(table.read()), table.note("source")) == ([(0,), (1,)], "first")

    table.replace(spark.range(5, 6))
    assert (tuples(table.read()), tuples(snapshot_df)) == ([(5,)], [(0,), (1,)])
    retired_dirs = {Path(folder).name for folder in table.retired_folders()}
    assert Path(snapshot_df.inputFiles()[0]).parent.name in retired_dirs
    assert Path(table.read().inputFiles()[0]).parent.name not in retired_dirs


def test_append_batch_is_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 0, 6):
        batch_df = spark.range(batch_id, batch_id + 1)
        StoredTable(spark, str(tmp_path)).append_batch(batch_df, batch_id)
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert tuples(stored_df) == tuples(spark.range(7))
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    slow_writer = CommitLog(spark, str(tmp_path))
    fast_writer = CommitLog(spark, str(tmp_path))
    fast_writer.append({"writer": "fast"})
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append({"writer": "slow"})
    assert slow_writer.latest() == {"writer": "fast"}


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_rejects_duplicate_or_null_keys_before_writing(keyed, changes, keys):
    keyed.replace(changes((7, "old", 0)))
    with pytest.raises(KeyViolationError):
        keyed.replace(changes(*((key, "new", 0) for key in keys)))
    assert tuples(keyed.read()) == [(7, "old")]
    assert keyed.retired_folders() == []


def test_merge_rejects_null_key(keyed, changes):
    keyed.replace(changes((7, "old", 0)))
    with pytest.raises(Exception, match="null key"):
        keyed.merge(changes((None, "new", 1), (7, "new", 1)))
    assert tuples(keyed.read()) == [(7, "old")]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 0)])
@pytest.mark.parametrize(
    "untouched", [0, 100], ids=["folded into base", "folded beside base"]
)
def test_merges_are_order_independent(keyed, changes, monkeypatch, order, untouched):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    unchanged_rows = [(key, "base") for key in range(10, 10 + untouched)]
    keyed.replace(
        changes((1, "base", 0), (2, "base", 0), *((*row, 0) for row in unchanged_rows))
    )
    batches = [
        changes((1, "first", 1), (2, None, 1), (3, "added", 1)),
        changes((1, "second", 2), (1, "second", 2), (2, "restored", 2)),
        changes((1, "third", 3), (3, None, 3), (4, None, 3)),
    ]
    for batch_index in order:
        keyed.merge(batches[batch_index])
    expected = [(1, "third"), (2, "restored"), *unchanged_rows]
    assert tuples(keyed.read()) == expected

    keyed.compact()
    keyed.merge(batches[0])
    assert tuples(keyed.read()) == expected


def test_compaction_preserves_aggregates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table = AggregateTable(
        spark, str(tmp_path), ["film"], {"seen": "sum", "last": "max"}
    )
    for batch_id in (0, 1, 2, 2, 3):
        rows = [("a", 1, batch_id), ("a", 1, None)]
        table.append_batch(
            create_small_df(spark, rows, "film string, seen int, last int"), batch_id
        )
    assert tuples(table.read()) == [("a", 8, 3)]
    assert table.retired_folders()


def test_scratch_tables_are_written_under_shared_root(spark):
    file_path = materialize(spark.range(1), "numbers").inputFiles()[0]
    assert get_shared_root(spark).removeprefix("file:") in file_path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ReelmoodError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored(spark):
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile")
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with session_settings(spark, dict.fromkeys(conf_keys, "3")):
        assert spark.conf.get(conf_keys[0]) == "3"
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values

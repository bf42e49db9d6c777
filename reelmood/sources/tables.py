"""Output tables with atomic overwrites and upserts on plain Parquet.

Overwriting a folder deletes the old rows before the new ones exist, and plain Parquet has no
MERGE. Each write therefore goes to a new folder, followed by a commit log entry listing the table's
folders. A job that fails before committing leaves the table unchanged. This module never deletes
files; :meth:`StoredTable.retired_folders` lists the folders that a retention policy may remove.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmood.errors import TableNotFoundError
from reelmood.functions.literals import sql_string
from reelmood.operators.joins import broadcast_if_small, has_at_most_rows
from reelmood.operators.keys import latest_per_key, require_unique_keys
from reelmood.sources.files import CommitLog, resolve_hadoop_path, qualify_path

# Metadata columns of a keyed table. They are stored but hidden from readers.
REVISION = "_revision"
REMOVED = "_removed"

# Appended folders are compacted when their count exceeds this limit.
MAX_FOLDERS = 32

# Maximum number of change rows outside a keyed table's base. Their keys are broadcast on read.
MAX_CHANGES = 4_000_000

_EMPTY_TABLE_STATE = {"folders": [], "folded": 0, "notes": {}}


class StoredTable:
    """A Parquet table with atomic overwrites and appends."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.partition_by = list(partition_by)
        self._journal = CommitLog(spark, f"{self.location}/journal")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self._state()
        return self._scan(state, state["folders"])

    def note(self, name: str, default=None):
        """Return a metadata value committed with an earlier write, or ``default``."""
        return (self._journal.latest() or _EMPTY_TABLE_STATE)["notes"].get(
            name, default
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows`` and record ``notes`` in the same commit."""
        state = self._journal.latest() or _EMPTY_TABLE_STATE
        self._write(rows, [], state["notes"] | notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` and record ``notes`` in the same commit."""
        state = self._journal.latest() or _EMPTY_TABLE_STATE
        self._write(rows, state["folders"], state["notes"] | notes, state["folded"])
        if len(state["folders"]) - state["folded"] >= MAX_FOLDERS:
            self._fold()

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping the write if it was already committed."""
        if batch_id > self.note("batch_id", -1):
            self.append(rows, batch_id=batch_id)
        else:
            # The batch must still run so that the stream's stateful operators commit their state.
            rows.write.format("noop").mode("append").save()

    def compact(self) -> None:
        """Rewrite the table into a single folder."""
        self._write(self.read(), [], self._state()["notes"])

    def retired_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. Call only while no job is writing."""
        active_folders = set(self._state()["folders"])
        fs, data_path = resolve_hadoop_path(self.spark, f"{self.location}/data")
        names = sorted(
            status.getPath().getName() for status in fs.listStatus(data_path)
        )
        return [self._path([name]) for name in names if name not in active_folders]

    def _fold(self) -> None:
        """Compact the folders appended since the last compaction into one."""
        state = self._state()
        compacted = state["folders"][: state["folded"]]
        pending = state["folders"][state["folded"] :]
        self._write(
            self._scan(state, pending), compacted, state["notes"], len(compacted) + 1
        )

    def _state(self) -> dict:
        state = self._journal.latest()
        if state is None:
            raise TableNotFoundError(f"nothing has been written to {self.location}")
        return state

    def _path(self, folders: Sequence[str]) -> str:
        folder_glob = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        return f"{self.location}/data/{folder_glob}"

    def _scan(self, state: dict, folders: Sequence[str]) -> DataFrame:
        """Read the given folders. Only the table's first folder is partitioned."""
        if self.partition_by and len(folders) > 1 and folders[0] == state["folders"][0]:
            return self._scan(state, folders[:1]).union(self._scan(state, folders[1:]))
        schema = StructType.fromJson(state["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(folders))
            .selectExpr(*schema.names)
        )

    def _write(
        self, rows: DataFrame, keep: Sequence[str], notes: dict, folded: int = 0
    ) -> None:
        """Write ``rows`` to a new folder and commit a snapshot of it and the ``keep`` folders."""
        folders = [*keep, uuid.uuid4().hex]
        rows.write.parquet(
            self._path(folders[-1:]), partitionBy=[] if keep else self.partition_by
        )
        entry = {"folders": folders, "folded": folded, "notes": notes}
        self._journal.append(entry | {"schema": rows.schema.jsonValue()})


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that accepts out-of-order changes.

    A merge writes only the changed rows. Reads apply them to the base (the first folder) by
    broadcasting their keys, so the base is never shuffled. If a merge leaves too many changes to
    broadcast, they are compacted into the base. When too many change folders accumulate, they are
    compacted together, or into the base once they reach 20% of its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, partition_by)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        state = self._state()
        base_folder, *change_folders = state["folders"]
        relations = {"base": self._scan(state, [base_folder])}
        if change_folders:
            relations["changes"] = self._scan(state, change_folders)
        return self.spark.sql(self._current_rows_sql(state), **relations)

    def publish(self, name: str, description: str) -> None:
        """Publish the current snapshot as a catalog view with its primary key and description."""
        state = self._state()
        base_folder, *change_folders = state["folders"]
        query = self._current_rows_sql(state).format(
            base=f"parquet.`{self._path([base_folder])}`",
            changes=f"parquet.`{self._path(change_folders)}`",
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {sql_string(description)} "
            f"TBLPROPERTIES ('primary_key' = {sql_string(', '.join(self.key))}) AS {query}"
        )

    def replace(self, rows: DataFrame, keys_checked: bool = False, **notes) -> None:
        """Overwrite the table with ``rows``, rejecting null or duplicate keys before writing.

        If ``rows`` is expensive to compute, validate the keys beforehand and set ``keys_checked``.
        """
        if not keys_checked:
            require_unique_keys(rows, self.key)
        super().replace(_with_metadata_columns(rows), **notes)

    def merge(self, changes: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert or delete rows. ``keys`` is an optional, cheaper DataFrame with the same keys.

        The highest ``_revision`` per key takes precedence, so late and duplicate changes are safe.
        Without that column, only new keys are inserted. A change with ``_removed`` set is a
        tombstone: it hides the key and prevents older changes from restoring it.
        """
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in self.key)
        latest_df = latest_per_key(
            _with_metadata_columns(changes), self.key, [REVISION]
        ).withColumn(
            REMOVED,
            F.expr(
                f"IF({key_not_null}, {REMOVED}, raise_error('a change has a null key'))"
            ),
        )
        if self.exists():
            latest_df = self._newer_than_stored(
                latest_df, changes if keys is None else keys
            )
        self.append(latest_df)
        if not self._has_few_changes(self._state()):
            self.compact()

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a streaming aggregate's updated rows, using ``batch_id`` as the revision."""
        versioned_df = rows.selectExpr("*", f"{batch_id}L AS {REVISION}")
        super().append_batch(_with_metadata_columns(versioned_df), batch_id)

    def compact(self) -> None:
        """Rewrite the table into a single folder so that reads are plain scans."""
        self._rewrite(self._state(), keep=0)

    def _has_few_changes(self, state: dict) -> bool:
        change_folders = state["folders"][1:]
        return not change_folders or has_at_most_rows(
            self._scan(state, change_folders), MAX_CHANGES
        )

    def _newer_than_stored(self, changes: DataFrame, keys: DataFrame) -> DataFrame:
        """Drop stale changes. Small batches are broadcast to avoid shuffling all stored keys."""
        matched_df = (
            super()
            .read()
            .join(broadcast_if_small(keys.select(self.key)), self.key, "semi")
        )
        revisions_df = matched_df.groupBy(self.key).agg(
            F.max(REVISION).alias("stored_revision")
        )
        is_newer = f"stored_revision IS NULL OR {REVISION} > stored_revision"
        return (
            changes.join(revisions_df, self.key, "left")
            .filter(is_newer)
            .select(changes.columns)
        )

    def _fold(self) -> None:
        state = self._state()
        base_folder, *change_folders = state["folders"]
        rewrite_base = (
            5 * self._scan(state, change_folders).count()
            >= self._scan(state, [base_folder]).count()
        )
        self._rewrite(state, keep=0 if rewrite_base else 1)

    def _rewrite(self, state: dict, keep: int) -> None:
        rows = latest_per_key(
            self._scan(state, state["folders"][keep:]), self.key, [REVISION]
        )
        self._write(rows, state["folders"][:keep], state["notes"])

    def _current_rows_sql(self, state: dict) -> str:
        """Build the snapshot query template over ``{base}`` and any ``{changes}``."""
        columns = [field["name"] for field in state["schema"]["fields"]]
        data_cols = ", ".join(
            name for name in columns if name not in (REVISION, REMOVED)
        )
        if len(state["folders"]) == 1:
            return f"SELECT {data_cols} FROM {{base}} WHERE NOT {REMOVED}"
        key = ", ".join(self.key)
        hint = "/*+ BROADCAST(changed) */" if self._has_few_changes(state) else ""
        return f"""
            SELECT {hint} {data_cols}
            FROM {{base}} ANTI JOIN (SELECT {key} FROM {{changes}}) changed USING ({key})
            WHERE NOT {REMOVED}
            UNION ALL
            SELECT newest.* EXCEPT ({REMOVED})
            FROM (SELECT max_by(struct({data_cols}, {REMOVED}), {REVISION}) AS newest
                  FROM {{changes}} GROUP BY {key})
            WHERE NOT newest.{REMOVED}
        """


class AggregateTable(StoredTable):
    """A table of per-key aggregates. Writes append partial aggregates, and reads merge them.

    ``combine`` maps each column to the SQL aggregate that merges it, such as 'sum' or 'max'.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        combine: Mapping[str, str],
    ):
        super().__init__(spark, location)
        self.key = list(key)
        self.combine = dict(combine)

    def read(self) -> DataFrame:
        """Return one row per key with its current aggregates."""
        return self._combined(super().read())

    def append(self, rows: DataFrame, **notes) -> None:
        """Aggregate ``rows`` by key and append the partial results."""
        super().append(self._combined(rows), **notes)

    def _combined(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.combine.items()
        )
        return rows.groupBy(self.key).agg(*agg_exprs)

    def _fold(self) -> None:
        self.compact()


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, location)
    table.replace(rows)
    return table.read()


def _with_metadata_columns(rows: DataFrame) -> DataFrame:
    defaults = {REVISION: "0", REMOVED: "false"}
    missing = [
        f"{value} AS {name}"
        for name, value in defaults.items()
        if name not in rows.columns
    ]
    return rows.selectExpr("*", *missing)

"""Path helpers and a JSON commit log for any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from reelmood.errors import ConcurrentWriteError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class CommitLog:
    """A directory of sequentially numbered JSON entries, where the latest is the current state.

    An entry is committed only after it is fully written, so an interrupted write leaves the
    previous entry current. The log assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._folder = log_dir
        self._fs, self._root = resolve_hadoop_path(spark, log_dir)
        entries = self._fs.globStatus(self._root.suffix("/*.json"))
        latest_filename = (
            entries[len(entries) - 1].getPath().getName() if entries else "0"
        )
        self._number = int(latest_filename.removesuffix(".json"))

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        while self._fs.exists(self._entry(self._number + 1)):
            self._number += 1
        if not self._number:
            return None
        with closing(self._fs.open(self._entry(self._number))) as stream:
            return json.loads(stream.readAllBytes())

    def append(self, entry: dict) -> None:
        """Commit ``entry``, failing if another writer has committed since the last read."""
        temp_path = self._root.suffix(f"/{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(entry).encode())
        target_path = self._entry(self._number + 1)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise ConcurrentWriteError(f"another writer has changed {self._folder}")
        self._number += 1

    def _entry(self, version: int):
        return self._root.suffix(f"/{version:012d}.json")

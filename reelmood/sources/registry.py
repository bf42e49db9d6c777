"""Model registry: training runs, registered versions and stage transition history."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.errors import ModelUnavailableError
from reelmood.operators.descent import TrainingSettings
from reelmood.operators.joins import as_of_lookup
from reelmood.operators.network import Network, has_valid_layers
from reelmood.sources.inputs import SCHEMAS, read_input
from reelmood.sources.tables import StoredTable
from reelmood.workspace import create_small_df

MODEL_NAME = "review_polarity"
STAGING, PRODUCTION = "Staging", "Production"

VERSION_KEY = ["model_name", "model_version"]

_TABLES = ("model_runs", "model_versions", "stage_changes")


class LoadedModel(NamedTuple):
    """A registered model version and its network."""

    name: str
    version: int
    network: Network


@dataclass(frozen=True)
class Registry:
    """A snapshot of the three registry tables."""

    runs: DataFrame
    versions: DataFrame
    stage_changes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Registry":
        """Read the registry from the input tables."""
        return cls(*(read_input(spark, data_dir, table) for table in _TABLES))

    def sound_runs(self) -> DataFrame:
        """Return runs whose saved network has valid layer shapes and only finite values."""
        return self.runs.filter(has_valid_layers())

    def usable_runs(self) -> DataFrame:
        """Return valid runs referenced by at least one registered version."""
        return self.sound_runs().join(self.versions, "run_id", "left_semi")

    def checked_versions(self) -> DataFrame:
        """Return all model versions, with a null ``run_id`` if the run is missing or invalid."""
        valid_runs = self.sound_runs().selectExpr("run_id", "run_id AS sound_run_id")
        joined = self.versions.join(valid_runs, "run_id", "left")
        return joined.selectExpr(*VERSION_KEY, "sound_run_id AS run_id")

    def stages(self) -> DataFrame:
        """Return the current ``model_version`` for each ``model_name`` and ``stage``."""
        latest_version = F.expr("max_by(model_version, change_id) AS model_version")
        return self.stage_changes.groupBy("model_name", "stage").agg(latest_version)

    def version_as_of(
        self, events: DataFrame, stage: str, timestamp_col: str, output_col: str
    ) -> DataFrame:
        """Add the version of each event's model that was in ``stage`` as of ``timestamp_col``."""
        changes = self.stage_changes.filter(F.col("stage") == stage)
        version_history = changes.withColumnRenamed("model_version", "setting")
        return as_of_lookup(
            events, version_history, "model_name", timestamp_col, output_col
        )

    def version_in(self, name: str, stage: str) -> int | None:
        """Return the model's current version in ``stage``, or None if there is none."""
        changes = self.stage_changes.filter(F.col("model_name") == name)
        changes = changes.filter(F.col("stage") == stage)
        latest_change = (
            changes.orderBy(F.desc("change_id")).select("model_version").first()
        )
        return latest_change and latest_change.model_version

    def load(
        self, name: str = MODEL_NAME, selector: str | int = PRODUCTION
    ) -> LoadedModel:
        """Load a model by stage or version number, or raise :class:`ModelUnavailableError`."""
        matches_name = F.col("model_name") == name
        version = (
            self.version_in(name, selector) if isinstance(selector, str) else selector
        )
        if version is None:
            raise ModelUnavailableError(
                f"no version of {name!r} is in stage {selector!r}"
            )
        version_df = self.versions.filter(
            matches_name & (F.col("model_version") == version)
        )
        entry = version_df.select("run_id").first()
        if entry is None:
            raise ModelUnavailableError(f"{name!r} has no version {version}")
        run = (
            self.sound_runs()
            .filter(F.col("run_id") == entry.run_id)
            .select("layers")
            .first()
        )
        if run is None:
            raise ModelUnavailableError(
                f"version {version} of {name!r} has no sound network"
            )
        return LoadedModel(name, version, Network.from_layers(run.layers))


class RegistryStore:
    """A writable, append-only registry that supports one writer at a time.

    All operations are idempotent, so retrying after a failure does not create duplicates.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables = {
            name: StoredTable(spark, f"{location}/{name}") for name in _TABLES
        }

    @classmethod
    def seeded(
        cls, spark: SparkSession, location: str, data_dir: str
    ) -> "RegistryStore":
        """Open the store, seeding any missing tables from the input registry."""
        store = cls(spark, location)
        for name, table in store._tables.items():
            if not table.exists():
                table.replace(read_input(spark, data_dir, name))
        return store

    def read(self) -> Registry:
        """Return a snapshot of the stored registry."""
        return Registry(*map(self._read, _TABLES))

    def run(self, run_id: str) -> DataFrame:
        """Return the row for ``run_id``, or an empty DataFrame if it has not been saved."""
        return self._read("model_runs").filter(F.col("run_id") == run_id)

    def has_run(self, run_id: str) -> bool:
        """Return whether a run with this ID has been saved."""
        return self._tables["model_runs"].exists() and not self.run(run_id).isEmpty()

    def save_run(
        self, run_id: str, name: str, network: Network, settings: TrainingSettings
    ) -> None:
        """Save a network as a finished run, with its settings as JSON, unless that run exists."""
        if not self.has_run(run_id):
            settings_json = json.dumps(asdict(settings))
            run = (
                run_id,
                name,
                "FINISHED",
                datetime.now(UTC),
                network.to_layers(),
                settings_json,
            )
            schema = f"{SCHEMAS['model_runs']}, settings string"
            self._tables["model_runs"].append(
                create_small_df(self.spark, [run], schema)
            )

    def register_finished_runs(self) -> None:
        """Register each valid, finished, unregistered run as the next version of its model."""
        self._register(self._read("model_runs"))

    def register(self, run_id: str) -> int:
        """Register the run if needed and return its model version."""
        self._register(self.run(run_id))
        versions = self._read("model_versions").filter(F.col("run_id") == run_id)
        entry = versions.select("model_version").orderBy("model_version").first()
        if entry is None:
            raise ModelUnavailableError(
                f"run {run_id!r} is missing, unfinished or unsound"
            )
        return entry.model_version

    def set_stage(self, stage: str, versions: Mapping[str, int]) -> None:
        """Transition the given version of each model to ``stage``, unless it is already there."""
        if not versions:
            return
        history = self._read("stage_changes")
        is_target = (F.col("stage") == stage) & F.col("model_name").isin(list(versions))
        latest_changes = (
            history.groupBy(F.when(is_target, F.col("model_name")).alias("name"))
            .agg(
                F.expr("max_by(model_version, change_id) AS now"),
                F.expr("max(change_id) AS id"),
            )
            .collect()
        )
        transitions = sorted(
            versions.items() - {(row.name, row.now) for row in latest_changes}
        )
        next_id = max((row.id for row in latest_changes), default=0) + 1
        changes = [
            (change_id, name, stage, version, datetime.now(UTC))
            for change_id, (name, version) in enumerate(transitions, next_id)
        ]
        if changes:
            changes_df = create_small_df(self.spark, changes, SCHEMAS["stage_changes"])
            self._tables["stage_changes"].append(changes_df)

    def _read(self, name: str) -> DataFrame:
        table = self._tables[name]
        return (
            table.read()
            if table.exists()
            else create_small_df(self.spark, [], SCHEMAS[name])
        )

    def _register(self, runs: DataFrame) -> None:
        versions = self._read("model_versions")
        max_versions = versions.groupBy("model_name").agg(
            F.expr("max(model_version) AS highest")
        )
        row_number_sql = (
            "row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id)"
        )
        self._tables["model_versions"].append(
            runs.filter(has_valid_layers() & (F.col("run_status") == "FINISHED"))
            .join(versions, "run_id", "left_anti")
            .join(max_versions, "model_name", "left")
            .selectExpr(
                "model_name",
                f"coalesce(highest, 0) + {row_number_sql} AS model_version",
                "run_id",
                "current_timestamp() AS registered_at",
            )
        )

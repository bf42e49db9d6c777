"""Temporary feature tables, registries and training runs for the built-in queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.literals import sql_string
from reelmood.jobs.datasets import load_labelled_vectors
from reelmood.jobs.features import TABLE_NAME, FeatureTable, build_feature_table
from reelmood.jobs.training import TrainingRun
from reelmood.sources.registry import RegistryStore
from reelmood.workspace import materialize, new_scratch_path, get_shared_root

# Dropping this database removes every catalog entry created by the queries.
DATABASE = "reelmood_scratch"


def unique_table_name(spark: SparkSession, stem: str = TABLE_NAME) -> str:
    """Return a unique table name in the scratch database, creating the database if needed."""
    database_path = f"{get_shared_root(spark)}/reelmood/database"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION {sql_string(database_path)}"
    )
    return f"{DATABASE}.{stem}_{uuid.uuid4().hex[:12]}"


def create_scratch_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Build a scratch feature table from the training split."""
    return build_feature_table(
        spark, data_dir, new_scratch_path(spark, "features"), unique_table_name(spark)
    )


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labelled training vectors, for training that does not need word IDs."""
    return materialize(load_labelled_vectors(spark, data_dir), "examples")


def copy_registry(spark: SparkSession, data_dir: str) -> RegistryStore:
    """Create a writable copy of the input registry."""
    return RegistryStore.seeded(spark, new_scratch_path(spark, "registry"), data_dir)


def run(spark: SparkSession, registry: RegistryStore | None = None) -> TrainingRun:
    """Create an unsaved training run in the given registry, or in a new empty one."""
    return TrainingRun(
        registry or RegistryStore(spark, new_scratch_path(spark, "registry")),
        uuid.uuid4().hex,
    )

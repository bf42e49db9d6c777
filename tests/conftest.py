"""Shared fixtures for the Spark session and input data directories."""

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmood.sources.lexicon import Lexicon
from tests.awkward import make_edge_case_tables
from tests.support import Stop, make_lexicon, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelmood-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Tests run many short queries, where planning takes longer than execution.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # A large UTC offset exposes dates wrongly computed in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with a little over a thousand training reviews."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample tables with about a hundred training reviews."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Edge-case tables with duplicates, nulls, ties and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def lexicon(spark) -> Lexicon:
    """A minimal lexicon with two words, an emoticon and every kind of rule term."""
    terms = [("very", "booster", 0.293), ("kind of", "booster", -0.293)]
    terms += [("not", "negator", -0.74), ("bad news", "idiom", 3.0)]
    return make_lexicon(spark, {"good": 1.9, "bad": -2.5, ":)": 2.0}, terms)


@pytest.fixture
def stop_after(monkeypatch):
    """Patch a method to raise :class:`Stop` once, right after its n-th call completes."""

    def inject_failure(owner: type, method: str, calls: int = 1) -> None:
        original = getattr(owner, method)
        counter = count(1)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            if next(counter) == calls:
                raise Stop
            return result

        monkeypatch.setattr(owner, method, wrapper)

    return inject_failure

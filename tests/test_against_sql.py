"""Test that every query with an exact result matches its DuckDB reference SQL."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelmood.plans.catalog import QUERIES
from tests.support import assert_same_rows, get_physical_plan, run_sql, write_inputs


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        vars(import_module(module_name)).get(query.__name__.upper())
        if find_spec(module_name)
        else None
    )


EXACT_QUERIES = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# These queries either return rows for empty input or run a fitting step on the input first.
EMPTY_INPUT_QUERIES = [
    "feature_drift_psi",
    "padded_sequences",
    "promote_model",
    "stream_feature_drift",
    "stream_review_ingest",
    "training_shape",
    "vocabulary",
    "vocabulary_drift",
]


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_rows(result, run_sql(data_dir, get_reference_sql(query)))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_inputs(tmp_path))

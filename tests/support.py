"""Helpers for building input tables and for comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.operators.network import PARAMETER_COUNT, Network, layer_views
from reelmood.sources.inputs import SCHEMAS
from reelmood.sources.lexicon import Lexicon
from reelmood.workspace import create_small_df

START = datetime(2025, 1, 6, tzinfo=UTC)


class Stop(Exception):
    """Raised to simulate an external job interruption."""


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from ``START`` (midnight UTC on a Monday)."""
    return START + timedelta(**offset)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, schema=to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def texts(spark, *texts: str | None) -> DataFrame:
    """Build a DataFrame of decoded reviews with sequential IDs starting at 1."""
    return create_small_df(
        spark, enumerate(texts, start=1), "review_id bigint, text string"
    )


def make_lexicon(spark, valences: dict[str, float], terms=()) -> Lexicon:
    """Build a lexicon from word valences and (term, kind, weight) tuples."""
    words_df = create_small_df(spark, valences.items(), "word string, valence double")
    return Lexicon.of(words_df, create_small_df(spark, terms, SCHEMAS["rule_terms"]))


def make_compound_network(slope: float) -> Network:
    """Build a network whose log-odds are ``slope`` times the compound score."""
    parameters = np.zeros(PARAMETER_COUNT)
    (w1, _), (w2, _), (w3, _) = layer_views(parameters)
    w1[3, :2], w2[:2, :2], w3[:2, 0] = (1, -1), np.eye(2), (slope, -slope)
    return Network(parameters)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(conn.sql(statement))


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by their non-float values."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    records = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(records, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(tuples(actual), tuples(expected), strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None or _contains_float(value) else (1, value)
        for value in row
    ]


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False

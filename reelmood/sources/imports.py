"""Convert corpora and lexicons from common distribution formats into input tables."""

import csv
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelmood.errors import ReelmoodError
from reelmood.functions.literals import sql_is_in
from reelmood.operators.keys import with_surrogate_key
from reelmood.sources.reviews import UNSUPERVISED
from reelmood.sources.uploads import UNLIMITED_JSON_OPTIONS

# Maps folder names to labels.
LABEL_FOLDERS = {"neg": 0, "pos": 1, "unsup": -1}

# Quoting as in RFC 4180.
CSV_DIALECT = {"header": "true", "escape": '"', "multiLine": "true"}


class CorpusColumns(NamedTuple):
    """The source column name for each review field."""

    review_id: str = "review_id"
    split: str = "split"
    text: str = "text"
    label: str = "label"

    def schema(self, names: list[str]) -> StructType:
        """Build the schema for the given source column names."""
        numeric_columns = (self.review_id, self.label)
        types = [
            LongType() if name in numeric_columns else StringType() for name in names
        ]
        return StructType(list(map(StructField, names, types)))


def read_reviews_from_files(
    spark: SparkSession, path: str, file_format: str, columns: CorpusColumns
) -> DataFrame:
    """Read ``review_id``, ``split``, ``text`` and ``label`` from UTF-8 CSV or JSON Lines files.

    Text of any length is preserved verbatim, and missing text becomes an empty string. Extra
    columns are ignored, and column order may vary between files. A malformed record fails the job.
    """
    if file_format == "csv":
        df = _read_csv(spark, path, columns)
    elif file_format == "json":
        reader = spark.read.options(mode="FAILFAST", **UNLIMITED_JSON_OPTIONS)
        df = reader.schema(columns.schema(list(columns))).json(path)
    else:
        raise ReelmoodError(f"unknown format {file_format!r}; choose csv or json")
    return df.toDF(*columns._fields).fillna({"text": ""})


def _read_csv(spark: SparkSession, path: str, columns: CorpusColumns) -> DataFrame:
    """Read CSV files grouped by header, because Spark matches CSV columns by position."""
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    numbered = lines.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() n"
    )
    headers = numbered.groupBy("file_path").agg(F.min_by("value", "n").alias("header"))
    dfs = [spark.createDataFrame([], columns.schema(list(columns))).limit(0)]
    for header, files in (
        headers.groupBy("header").agg(F.collect_list("file_path")).collect()
    ):
        (names,) = csv.reader([header.removeprefix("\ufeff")])
        if missing := [name for name in columns if name not in names]:
            raise ReelmoodError(f"{files[0]} has no column {missing[0]!r}")
        reader = spark.read.options(mode="FAILFAST", **CSV_DIALECT).schema(
            columns.schema(names)
        )
        # An explicit line separator stops Spark from normalizing line breaks in quoted values.
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        df = reader.csv(path, lineSep=line_sep).filter(
            sql_is_in("_metadata.file_path", files)
        )
        positional_df = df.toDF(*map(str, range(len(names))))
        dfs.append(positional_df.select(*(str(names.index(name)) for name in columns)))
    return reduce(DataFrame.union, dfs)


def read_reviews_from_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read a ``reviews`` table from text files at ``<root>/<split>/<label folder>/*.txt``.

    Unlabelled files go into a separate split. The files have no ids, so each gets a new surrogate
    key. Write the result once and read it back to keep the keys stable.
    """
    pattern = f"{root}/*/{{{','.join(LABEL_FOLDERS)}}}"
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(pattern)
    )
    label_map_args = ", ".join(
        f"'{folder}', {label}L" for folder, label in LABEL_FOLDERS.items()
    )
    label_expr = f"map({label_map_args})[split_part(path, '/', -2)]"
    reviews = files.selectExpr(
        "BIGINT(NULL) AS film_id",
        f"IF({label_expr} < 0, '{UNSUPERVISED}', split_part(path, '/', -3)) AS split",
        "content AS text",
        f"{label_expr} AS label",
        "TIMESTAMP(NULL) AS posted_at",
        "modificationTime AS received_at",
    )
    return with_surrogate_key(reviews, "review_id")


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``lexicon_lines`` table from a single tab-separated text file."""
    lines = spark.read.text(path, wholetext=True).selectExpr(
        r"posexplode(split(value, '\n'))"
    )
    return lines.selectExpr("pos + 1L AS line_no", "col AS line_text")

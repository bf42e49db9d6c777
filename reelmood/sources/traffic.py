"""Serving traffic: scoring requests, the endpoint's prediction log and label feedback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.outcomes import is_binary_label, is_probability
from reelmood.functions.vectors import is_valid_vector
from reelmood.sources.inputs import SCHEMAS, read_input
from reelmood.sources.tables import StoredTable

LOG_COLUMNS = [column.split()[0] for column in SCHEMAS["prediction_log"].split(", ")]


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated scoring requests, including invalid ones."""
    return read_input(spark, data_dir, "score_requests").dropDuplicates(["request_id"])


def read_valid_requests(
    spark: SparkSession, data_dir: str, labelled: bool = False
) -> DataFrame:
    """Read deduplicated requests with a valid vector and, if ``labelled``, a 0 or 1 label."""
    is_valid = is_valid_vector() & is_binary_label() if labelled else is_valid_vector()
    requests = read_input(spark, data_dir, "score_requests")
    return requests.filter(is_valid).dropDuplicates(["request_id"])


def read_log(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Read the log table at ``log_path``, defaulting to the endpoint's ``prediction_log``."""
    if log_path is None:
        return read_input(spark, data_dir, "prediction_log")
    return StoredTable(spark, log_path).read().select(LOG_COLUMNS)


def to_prediction_log(
    scored_df: DataFrame, id_col: str, model_name: str, timestamp: Column
) -> DataFrame:
    """Add missing prediction log columns to rows with ``model_version`` and ``probability``."""
    defaults = {
        "prediction_id": F.col(id_col),
        "review_id": F.lit(None).cast("bigint"),
        "model_name": F.lit(model_name),
        "latency_ms": F.lit(None).cast("int"),
        "predicted_at": timestamp,
        "received_at": timestamp,
    }
    return scored_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in scored_df.columns
        }
    )


def read_calls(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Read deduplicated calls from :func:`read_log`, including failed ones."""
    return read_log(spark, data_dir, log_path).dropDuplicates(["prediction_id"])


def filter_successful_calls(log_df: DataFrame) -> DataFrame:
    """Return deduplicated calls that have a valid probability."""
    return log_df.filter(is_probability()).dropDuplicates(["prediction_id"])


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full prediction log and apply :func:`filter_successful_calls`."""
    return filter_successful_calls(read_input(spark, data_dir, "prediction_log"))


def read_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feedback rows labelled 0 or 1, including duplicates."""
    return read_input(spark, data_dir, "label_feedback").filter(is_binary_label())

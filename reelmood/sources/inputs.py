"""Input tables, each stored as a Parquet file or directory and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

LAYERS_TYPE = "array<struct<weights: array<array<double>>, bias: array<double>>>"

SCHEMAS = {
    "reviews": (
        "review_id bigint, film_id bigint, split string, text binary, label bigint, "
        "posted_at timestamp, received_at timestamp"
    ),
    "review_edits": (
        "edit_id bigint, review_id bigint, is_deleted boolean, split string, text binary, "
        "label bigint, edited_at timestamp, received_at timestamp"
    ),
    "review_uploads": "line_id bigint, file_path string, line_text string, landed_at timestamp",
    "lexicon_lines": "line_no bigint, line_text string",
    "rule_terms": "term string, term_kind string, weight double",
    "model_runs": (
        "run_id string, model_name string, run_status string, started_at timestamp, "
        f"layers {LAYERS_TYPE}"
    ),
    "model_versions": (
        "model_name string, model_version bigint, run_id string, registered_at timestamp"
    ),
    "stage_changes": (
        "change_id bigint, model_name string, stage string, model_version bigint, "
        "changed_at timestamp"
    ),
    "score_requests": (
        "request_id bigint, model_name string, stage string, model_version bigint, "
        "features array<double>, label bigint, requested_at timestamp, received_at timestamp"
    ),
    "prediction_log": (
        "prediction_id bigint, review_id bigint, model_name string, model_version bigint, "
        "probability double, latency_ms int, predicted_at timestamp, received_at timestamp"
    ),
    "label_feedback": (
        "feedback_id bigint, prediction_id bigint, label bigint, labelled_at timestamp, "
        "received_at timestamp"
    ),
    "served_features": "prediction_id bigint, features array<double>, received_at timestamp",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table. ``data_dir`` may be any URI that Spark can read."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table, including duplicate and invalid rows."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))

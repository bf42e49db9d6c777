"""Queries on the raw corpus and on uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.outcomes import class_name
from reelmood.jobs.ingest import ingest_uploads
from reelmood.operators.keys import first_by_key, with_surrogate_key
from reelmood.operators.profiles import audit_corpus, audit_uploads
from reelmood.sources.inputs import input_path, read_input
from reelmood.sources.reviews import (
    TRAIN,
    distinct_reviews,
    read_raw_reviews,
    decode_valid_rows,
    get_undecodable_rows,
)
from reelmood.sources.tables import write_table
from reelmood.sources.uploads import parse_uploads
from reelmood.workspace import new_scratch_path

TRIAL_REVIEWS = 100
PREVIEW_REVIEWS = 11
PREVIEW_BYTES = 50


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text and label of each training review, quarantining undecodable rows."""
    raw_df = read_raw_reviews(spark, data_dir, TRAIN)
    write_table(get_undecodable_rows(raw_df), new_scratch_path(spark, "quarantine"))
    return distinct_reviews(raw_df).select("review_id", "text", "label")


def take_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 decodable training reviews with the lowest ids, as input for a trial run."""
    reviews_df = decode_valid_rows(read_raw_reviews(spark, data_dir, TRAIN)).select(
        "review_id", "text", "label"
    )
    return first_by_key(reviews_df, "review_id", TRIAL_REVIEWS)


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded leading bytes and the label of the first 11 training reviews."""
    previews_df = read_raw_reviews(spark, data_dir, TRAIN).select(
        "review_id",
        F.expr(f"coalesce(hex(substring(text, 1, {PREVIEW_BYTES})), '') AS head_hex"),
        class_name(F.col("label")).alias("label_name"),
    )
    limited_df = first_by_key(previews_df, "review_id", PREVIEW_REVIEWS)
    return limited_df.selectExpr(
        "row_number() OVER (ORDER BY review_id) AS ordinal", "*"
    )


def review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a surrogate key to every raw row, including duplicates, and persist it for stability."""
    raw_df = read_raw_reviews(spark, data_dir).select(
        "review_id", "split", "label", "text"
    )
    return write_table(
        with_surrogate_key(raw_df), new_scratch_path(spark, "keyed_reviews")
    ).drop("text")


def corpus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, undecodable texts, class balance and invalid labels for each split."""
    return audit_corpus(read_raw_reviews(spark, data_dir))


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded lines, quarantining invalid ones, and return the corpus table."""
    landing_path = input_path(data_dir, "review_uploads")
    return ingest_uploads(spark, landing_path, new_scratch_path(spark, "corpus"))


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, superseded and rejected upload lines by day and reason."""
    return audit_uploads(parse_uploads(read_input(spark, data_dir, "review_uploads")))

"""Read the review corpus, deduplicate it, quarantine invalid UTF-8 and apply edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.outcomes import is_binary_label
from reelmood.functions.text import decode_text, is_decodable
from reelmood.operators.keys import latest_per_key
from reelmood.sources.inputs import read_input

TRAIN, TEST, UNSUPERVISED = SPLITS = ("train", "test", "unsupervised")

# Ordering columns for a review's edits. The edit that sorts highest takes precedence.
EDIT_ORDER = ("edited_at", "edit_id")


def read_raw_reviews(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read raw reviews, optionally filtered to one split."""
    raw_df = read_input(spark, data_dir, "reviews")
    return raw_df if split is None else raw_df.filter(F.col("split") == split)


def decode_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Drop rows with invalid UTF-8 text and decode the rest. Null text becomes an empty string."""
    return raw_df.filter(is_decodable("text")).withColumn("text", decode_text("text"))


def get_undecodable_rows(raw_df: DataFrame, key: str = "review_id") -> DataFrame:
    """Return one quarantine row per key with invalid UTF-8 text, preserving the raw bytes."""
    invalid_df = raw_df.filter(~is_decodable("text")).dropDuplicates([key])
    return invalid_df.withColumn("reason", F.lit("invalid_utf8"))


def distinct_reviews(raw_df: DataFrame) -> DataFrame:
    """Decode valid reviews and deduplicate them by ``review_id``.

    This is the only shuffle of review text. Each task drops its own duplicates before the shuffle,
    and downstream per-review steps reuse the partitioning by ``review_id``.
    """
    return decode_valid_rows(raw_df).dropDuplicates(["review_id"])


def read_reviews(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read decoded, deduplicated reviews, optionally filtered to one split."""
    return distinct_reviews(read_raw_reviews(spark, data_dir, split))


def read_labelled_reviews(
    spark: SparkSession, data_dir: str, split: str = TRAIN
) -> DataFrame:
    """Read decoded, deduplicated reviews labelled 0 or 1 from one split."""
    return distinct_reviews(
        read_raw_reviews(spark, data_dir, split).filter(is_binary_label())
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each review."""
    return latest_per_key(edits, ["review_id"], EDIT_ORDER)


def to_baseline_edits(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert corpus rows to the edit schema so that any real edit supersedes them."""
    return raw_df.selectExpr(
        "review_id",
        "false AS is_deleted",
        "split",
        "text",
        "label",
        "CAST(NULL AS TIMESTAMP) AS edited_at",
        "CAST(NULL AS BIGINT) AS edit_id",
        *extra_cols,
    )


def current_state(raw_df: DataFrame, edits: DataFrame | None = None) -> DataFrame:
    """Apply edits and return one undecoded row per review, flagging deletes with ``is_deleted``."""
    originals = to_baseline_edits(raw_df)
    if edits is None:
        return originals.dropDuplicates(["review_id"])
    return get_latest_edits(originals.unionByName(edits.select(originals.columns)))

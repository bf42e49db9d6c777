"""Feature history (SCD Type 2) for reproducing training sets as of any point in time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.vectors import SCORE_COLUMNS
from reelmood.operators.ranking import with_preceding_extreme, with_range_buckets
from reelmood.operators.sentiment import score_sentiment
from reelmood.sources.lexicon import Lexicon
from reelmood.sources.reviews import (
    EDIT_ORDER,
    TRAIN,
    to_baseline_edits,
    decode_valid_rows,
)
from reelmood.sources.tables import KeyedTable
from reelmood.workspace import materialize

HISTORY_NAME = "sentiment_feature_history"
DESCRIPTION = (
    "Sentiment scores and label of each review, with the period in which they held"
)


class FeatureHistory:
    """A history table for one split, with a row per review and validity period.

    Periods use arrival time: a revision of the text and label is valid from when it is received
    until a newer edit is received. An edit that arrives after a newer one never takes effect and
    produces no row.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = HISTORY_NAME):
        self.spark = spark
        self.name = name
        self._rows = KeyedTable(spark, location, ["review_id", "valid_from"])

    def rebuild(
        self, raw: DataFrame, edits: DataFrame, lexicon: Lexicon, split: str = TRAIN
    ) -> None:
        """Rebuild the table from the raw reviews of all splits and all their edits.

        Validity periods are computed on a narrow projection. Only revisions that took effect are
        scored.
        """
        baseline = to_baseline_edits(raw, "received_at")
        changes = baseline.unionByName(edits.select(baseline.columns))
        join_key = F.struct("review_id", "edit_id").alias("state")
        periods = materialize(
            _build_validity_periods(changes).select(join_key, "valid_from", "valid_to"),
            "periods",
        )

        decoded = decode_valid_rows(
            changes.filter(~F.col("is_deleted") & (F.col("split") == split))
        )
        texts = decoded.select(join_key, "text", "label").dropDuplicates(["state"])
        scores = score_sentiment(texts.join(periods, "state"), lexicon, key="state")
        columns = (
            "state.review_id",
            "valid_from",
            "valid_to",
            "state.edit_id",
            *SCORE_COLUMNS,
        )
        self._rows.replace(
            scores.selectExpr(*columns, "label AS labels"), keys_checked=True
        )
        self._rows.publish(self.name, DESCRIPTION)

    def read(self) -> DataFrame:
        """Read the full history from the catalog. Current rows have a null ``valid_to``."""
        if not self.spark.catalog.tableExists(self.name):
            self._rows.publish(self.name, DESCRIPTION)
        return self.spark.table(self.name)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return rows valid at ``timestamp`` (``valid_from`` inclusive, ``valid_to`` exclusive)."""
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
        return self._rows.read().filter(
            (F.col("valid_from") <= timestamp) & not_expired
        )


def _build_validity_periods(changes: DataFrame) -> DataFrame:
    """Compute the period during which each revision was the latest known for its review.

    The number of changes per review is unbounded, so they are never sorted in a single task.
    """
    by_arrival = changes.groupBy("review_id", F.col("received_at").alias("valid_from"))
    latest_revisions = by_arrival.agg(F.max(F.struct(*EDIT_ORDER)).alias("revision"))
    bucketed = with_range_buckets(latest_revisions, ["review_id"], "valid_from")
    with_prior_max = with_preceding_extreme(
        bucketed, "review_id", "valid_from", "max", "revision"
    )
    effective = with_prior_max.filter("max_revision IS NULL OR revision > max_revision")
    periods = with_preceding_extreme(
        effective, "review_id", "valid_from", "min", "valid_from", descending=True
    )
    periods = periods.withColumnRenamed("min_valid_from", "valid_to")
    return periods.select("review_id", "revision.edit_id", "valid_from", "valid_to")

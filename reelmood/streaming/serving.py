"""Streaming monitors for model serving: outages, accuracy against feedback, and feature drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.functions.dates import utc_date
from reelmood.functions.outcomes import is_binary_label, is_probability, predicted_class
from reelmood.functions.vectors import is_valid_vector
from reelmood.operators.drift import MIN_ALERT_ROWS, Baseline, feature_drift
from reelmood.operators.joins import broadcast_if_small, find_hot_keys, salted_lookup
from reelmood.operators.monitoring import sliding_health
from reelmood.sources.tables import KeyedTable, StoredTable, AggregateTable
from reelmood.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    deduplicate_stream,
    start_stream,
)

# Maximum delay between a prediction and its feedback for the two to be joined.
FEEDBACK_WINDOW = timedelta(hours=168)

_MICROSECOND = timedelta(microseconds=1)
_WINDOW_MICROS = FEEDBACK_WINDOW // _MICROSECOND


class ServingHealthStream:
    """Tracks failures and latency by model name in sliding one-hour windows."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.windows = KeyedTable(
            spark, f"{location}/windows", ["model_name", "window_start"]
        )

    def start(
        self, log: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Upsert the windows affected by each batch, so late-arriving calls are included."""
        projected_df = log.drop("review_id", "model_version", "received_at")
        metrics = sliding_health(deduplicate_stream(projected_df, "prediction_id"))
        return start_stream(
            metrics, self.windows.append_batch, self.location, config, "update"
        )

    def read(self) -> DataFrame:
        """Return the metrics for all windows, including those still open."""
        return self.windows.read()


class FeatureDriftStream:
    """Tracks daily drift of the request features against a fixed baseline."""

    def __init__(self, spark: SparkSession, location: str, baseline: Baseline):
        self.location = location
        self.baseline = baseline
        self.days = KeyedTable(spark, f"{location}/days", ["requested_date", "feature"])

    def start(
        self, requests: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Upsert the days affected by each batch, so late-arriving requests are included."""
        valid_df = requests.filter(is_valid_vector()).select(
            "request_id", utc_date("requested_at").alias("requested_date"), "features"
        )
        deduped_df = deduplicate_stream(valid_df, "request_id")
        drift = feature_drift(
            deduped_df, self.baseline, ["requested_date"], MIN_ALERT_ROWS
        )
        return start_stream(
            drift, self.days.append_batch, self.location, config, "update"
        )

    def read(self) -> DataFrame:
        """Return the current drift metrics per day and feature."""
        return self.days.read()


class FeedbackAccuracyStream:
    """Tracks daily accuracy per model name, using feedback given within ``FEEDBACK_WINDOW``.

    A stream-stream join would keep all feedback for one prediction under a single state key.
    Instead, both sides are appended to a table, and each batch's rows are joined with each other
    and with earlier rows. Hot prediction ids are detected again in every batch.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        aggs = dict.fromkeys(["pairs", "agreeing", "delay_micros"], "sum")
        key_cols = ["model_name", "predicted_date"]
        self.days = AggregateTable(spark, f"{location}/days", key_cols, aggs)
        self._arrivals = StoredTable(spark, f"{location}/arrivals")

    def start(
        self, log: DataFrame, feedback: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Join the prediction and feedback streams. Either side of a match may arrive first."""
        predictions = log.filter(is_probability()).select(
            "prediction_id",
            "model_name",
            predicted_class(),
            F.expr("unix_micros(predicted_at) at"),
        )
        labels = feedback.filter(
            is_binary_label() & F.col("prediction_id").isNotNull()
        ).select(
            "prediction_id",
            "feedback_id",
            "label",
            F.unix_micros("labelled_at").alias("at"),
        )
        events = deduplicate_stream(predictions, "prediction_id").unionByName(
            deduplicate_stream(labels, "feedback_id"), allowMissingColumns=True
        )
        return start_stream(events, self._add, self.location, config)

    def read(self) -> DataFrame:
        """Return the current accuracy and mean feedback delay per model name and day."""
        micros_per_hour = timedelta(hours=1) // _MICROSECOND
        return self.days.read().selectExpr(
            "* EXCEPT (delay_micros)",
            "agreeing / pairs AS accuracy",
            f"DOUBLE(delay_micros) / pairs / {micros_per_hour} AS mean_delay_hours",
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_exprs = (
            "feedback_id IS NOT NULL AS is_feedback",
            f"{batch_id}L AS batch_id",
        )
        self._arrivals.append_batch(batch_df.selectExpr("*", *metadata_exprs), batch_id)
        joined_df = _join_timely_feedback(self._with_counterparts(batch_id))
        increments = joined_df.withColumn(
            "predicted_date", utc_date("predicted_at")
        ).selectExpr(
            *self.days.key,
            "1 AS pairs",
            "INT(label = predicted_class) AS agreeing",
            "CAST(delay AS DECIMAL(38, 0)) AS delay_micros",
        )
        self.days.append_batch(increments, batch_id)

    def _with_counterparts(self, batch_id: int) -> DataFrame:
        """Return a batch's rows plus earlier candidate matches from the other side of the join."""
        events = self._arrivals.read()
        batch_df = events.filter(f"batch_id = {batch_id}")
        min_ts, max_ts = batch_df.selectExpr(
            "nvl(min(at), 0)", "nvl(max(at), 0)"
        ).first()
        # This predicate is pushed down to the file scan, which skips history outside the window.
        in_window = F.col("at").between(
            min_ts - _WINDOW_MICROS, max_ts + _WINDOW_MICROS
        )
        history_df = events.filter(in_window & (F.col("batch_id") < batch_id))
        batch_keys = batch_df.groupBy("prediction_id").agg(
            F.expr("any(is_feedback) AS has_label"),
            F.expr("any(NOT is_feedback) AS has_answer"),
        )
        batch_keys = broadcast_if_small(
            batch_keys, bounded_by=batch_df.select("prediction_id")
        )
        hot_keys = find_hot_keys(history_df, "prediction_id")
        matched_df = salted_lookup(
            history_df,
            batch_keys,
            "prediction_id",
            "feedback_id",
            hot_keys,
            how="inner",
        )
        return batch_df.union(
            matched_df.filter("IF(is_feedback, has_answer, has_label)").select(
                batch_df.columns
            )
        )


def _join_timely_feedback(events: DataFrame) -> DataFrame:
    """Join feedback to predictions within the feedback window, salting hot keys, and add ``delay``."""
    labels = events.filter("is_feedback").select(
        "prediction_id", "feedback_id", "label", "at"
    )
    predictions = events.filter("NOT is_feedback").selectExpr(
        "prediction_id",
        "model_name",
        "predicted_class",
        "timestamp_micros(at) AS predicted_at",
    )
    hot_keys = find_hot_keys(labels, "prediction_id")
    joined_df = salted_lookup(
        labels, predictions, "prediction_id", "feedback_id", hot_keys, how="inner"
    )
    with_delay_df = joined_df.selectExpr("*", "at - unix_micros(predicted_at) AS delay")
    return with_delay_df.filter(F.col("delay").between(0, _WINDOW_MICROS))

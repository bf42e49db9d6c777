"""Queries that monitor served models over time."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.dates import utc_week
from reelmood.jobs.monitoring import (
    audit_serving,
    compare_served_features,
    update_drift_table,
    update_performance_table,
)
from reelmood.jobs.uploads import score_and_monitor_uploads
from reelmood.operators import drift, monitoring
from reelmood.plans import scratch
from reelmood.plans.evaluation import judged_predictions
from reelmood.sources.inputs import input_path, read_input
from reelmood.sources.lexicon import read_lexicon
from reelmood.sources.registry import Registry
from reelmood.sources.traffic import (
    read_calls,
    read_feedback,
    read_predictions,
    read_valid_requests,
)
from reelmood.workspace import new_scratch_path


def performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily accuracy and loss for each served version."""
    return update_performance_table(
        spark, data_dir, new_scratch_path(spark, "performance")
    )


def feedback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly feedback coverage, class bias and label conflicts per model name."""
    predictions = read_predictions(spark, data_dir)
    return monitoring.feedback_coverage(predictions, read_feedback(spark, data_dir))


def serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily calls, failures and exact latency percentiles per model name."""
    return monitoring.daily_health(read_calls(spark, data_dir))


def accuracy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where recent accuracy fell below its historical baseline, per model name."""
    return monitoring.accuracy_alerts(judged_predictions(spark, data_dir))


def stale_serving_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls each version served while in Production, in Staging, or in neither."""
    return audit_serving(read_calls(spark, data_dir), Registry.read(spark, data_dir))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the prediction distribution without using labels."""
    return drift.prediction_drift(read_predictions(spark, data_dir))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request feature's weekly population stability index against the feature table."""
    feature_table = scratch.create_scratch_feature_table(spark, data_dir)
    return update_drift_table(feature_table, data_dir, new_scratch_path(spark, "drift"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly percentiles for each request feature."""
    requests_with_week = read_valid_requests(spark, data_dir).withColumn(
        "week_start", utc_week("requested_at")
    )
    return drift.feature_quantiles(requests_with_week, ["week_start"])


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between each call's served features and those in the feature table."""
    served_features = read_input(spark, data_dir, "served_features")
    feature_table = scratch.create_scratch_feature_table(spark, data_dir)
    return compare_served_features(
        read_calls(spark, data_dir), served_features, feature_table
    )


def ingest_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all accepted uploads and report the daily accuracy and loss of those predictions."""
    landing_path = input_path(data_dir, "review_uploads")
    output_path = new_scratch_path(spark, "upload_scores")
    lexicon = read_lexicon(spark, data_dir)
    registry = Registry.read(spark, data_dir)
    return score_and_monitor_uploads(
        spark, landing_path, output_path, lexicon, registry
    )

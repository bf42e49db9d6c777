"""Monitoring tables: daily model performance, weekly feature drift and deployment audits."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.dates import utc_week
from reelmood.functions.vectors import FEATURE_NAMES, is_valid_vector
from reelmood.jobs.features import FeatureTable
from reelmood.operators.drift import feature_drift, fit_baseline
from reelmood.operators.joins import find_hot_keys, salted_lookup
from reelmood.operators.monitoring import daily_performance
from reelmood.sources.registry import PRODUCTION, STAGING, VERSION_KEY, Registry
from reelmood.sources.tables import StoredTable, write_table
from reelmood.sources.traffic import (
    filter_successful_calls,
    read_feedback,
    read_log,
    read_valid_requests,
)

# A served feature is skewed if it differs from the stored value by more than this.
SKEW_TOLERANCE = 0.05


def update_performance_table(
    spark: SparkSession,
    data_dir: str,
    location: str,
    since: date | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Write daily accuracy and loss for each served version and return the updated table.

    Feedback can arrive late for any past day, so all days are recomputed by default. If ``since``
    is set, the log is read only from that UTC date onwards and earlier rows are preserved.
    ``log_path`` optionally points to a scoring job's predictions, read instead of the endpoint log.
    """
    table = StoredTable(spark, location)
    log = read_log(spark, data_dir, log_path)
    if since is not None:
        log = log.filter(F.col("predicted_at") >= datetime.combine(since, time(), UTC))
    daily = daily_performance(
        filter_successful_calls(log), read_feedback(spark, data_dir)
    )
    if since is not None and table.exists():
        daily = daily.union(table.read().filter(F.col("predicted_date") < since))
    table.replace(daily)
    return table.read()


def update_drift_table(
    feature_table: FeatureTable, data_dir: str, location: str
) -> DataFrame:
    """Write and return weekly drift metrics for requests, with the feature table as baseline."""
    requests = read_valid_requests(feature_table.spark, data_dir)
    weekly = requests.withColumn("week_start", utc_week("requested_at"))
    drift = feature_drift(weekly, fit_baseline(feature_table.vectors()), ["week_start"])
    return write_table(drift, location)


def audit_serving(calls: DataFrame, registry: Registry) -> DataFrame:
    """Count each version's calls by its stage at call time: production, staging or none (stale)."""
    for stage, column in ((PRODUCTION, "in_production"), (STAGING, "in_staging")):
        calls = registry.version_as_of(calls, stage, "predicted_at", column)
    served_as = F.expr(
        "CASE model_version WHEN in_production THEN 'production' WHEN in_staging THEN 'staging' "
        "ELSE 'stale' END AS served_as"
    )
    return calls.groupBy(*VERSION_KEY, served_as).agg(
        F.expr("count(*) AS calls"),
        F.expr("min(predicted_at) AS first_at"),
        F.expr("max(predicted_at) AS last_at"),
    )


def compare_served_features(
    calls: DataFrame, served: DataFrame, table: FeatureTable
) -> DataFrame:
    """Detect training-serving skew by comparing each call's features with the feature table.

    A model trained on one version of a feature and served with another fails silently.
    Each ``<feature>_gap`` is served minus stored. ``outcome`` is 'close', 'skewed', or the reason
    no comparison was possible: 'not_logged', 'bad_features' or 'not_in_table'.
    """
    vectors = served.dropDuplicates(["prediction_id"]).select(
        "prediction_id", "features", is_valid_vector().alias("is_valid")
    )
    stored = table.vectors().selectExpr("review_id", "features AS stored")
    logged = calls.join(vectors, "prediction_id", "left")
    hot_keys = find_hot_keys(calls, "review_id")
    gaps = {
        f"{name}_gap": F.expr(
            f"IF(is_valid, round(features[{i}] - stored[{i}], 9), NULL)"
        )
        for i, name in enumerate(FEATURE_NAMES)
    }
    outcome = (
        F.when(F.col("is_valid").isNull(), "not_logged")
        .when(~F.col("is_valid"), "bad_features")
        .when(F.col("stored").isNull(), "not_in_table")
        .when(F.greatest(*map(F.abs, gaps)) > SKEW_TOLERANCE, "skewed")
        .otherwise("close")
    )
    joined = salted_lookup(
        logged, stored, "review_id", "prediction_id", hot_keys
    ).withColumns(gaps)
    return joined.select(
        "prediction_id", "review_id", *VERSION_KEY, outcome.alias("outcome"), *gaps
    )

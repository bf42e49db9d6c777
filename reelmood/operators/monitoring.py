"""Daily health and accuracy monitoring for served models."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.dates import utc_date, utc_week
from reelmood.functions.outcomes import (
    ratio_drop_exceeds,
    is_probability,
    log_loss,
    predicted_class,
)
from reelmood.operators.evaluation import SERVED_VERSION, attach_feedback
from reelmood.operators.ranking import with_running_totals

LATENCY_PERCENTILES = (50, 95, 99)

# A window is an outage if it reaches both this failure count and this failure rate.
OUTAGE_FAILURES = 3
OUTAGE_SHARE = Fraction(1, 5)


def daily_performance(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute volume, positive rate, accuracy and loss per model version and prediction date."""
    return performance_by_day(
        attach_feedback(predictions, feedback, keep_unjudged=True)
    )


def performance_by_day(outcomes: DataFrame) -> DataFrame:
    """Compute :func:`daily_performance` from ``predicted_class`` and a nullable ``label``."""
    return outcomes.groupBy(
        *SERVED_VERSION, utc_date("predicted_at").alias("predicted_date")
    ).agg(
        F.expr("count(*) AS predictions"),
        F.expr("avg(predicted_class) AS positive_rate"),
        F.expr("count(label) AS judged"),
        F.expr("avg(INT(predicted_class = label)) AS accuracy"),
        F.avg(log_loss()).alias("loss"),
    )


def feedback_coverage(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute weekly feedback coverage per model name, to show how reliable its accuracy is.

    ``disputed`` counts predictions with conflicting labels. Unequal ``positive_coverage`` and
    ``negative_coverage``, the labelled fractions of each predicted class, bias measured accuracy.
    """
    flags = feedback.groupBy("prediction_id").agg(
        F.expr("min(label) < max(label) AS is_disputed")
    )
    joined_df = predictions.select("*", predicted_class()).join(
        flags, "prediction_id", "left"
    )
    coverage = "avg(INT(is_disputed IS NOT NULL))"
    return joined_df.groupBy(
        "model_name", utc_week("predicted_at").alias("week_start")
    ).agg(
        F.expr("count(*) AS predictions"),
        F.expr("count(is_disputed) AS judged"),
        F.expr("count_if(is_disputed) AS disputed"),
        F.expr(f"{coverage} FILTER (WHERE predicted_class = 1) AS positive_coverage"),
        F.expr(f"{coverage} FILTER (WHERE predicted_class = 0) AS negative_coverage"),
    )


def daily_health(calls: DataFrame) -> DataFrame:
    """Compute call counts, failures and exact latency percentiles per model name and day.

    Percentiles are computed from a latency histogram to avoid sorting each day's calls.
    """
    group_cols = ["model_name", "predicted_date"]
    # Null latencies go in bucket 0, where they count towards ``calls`` but not ``timed``.
    histogram = calls.groupBy(
        "model_name",
        utc_date("predicted_at").alias("predicted_date"),
        F.expr("coalesce(latency_ms, 0) AS latency"),
    ).agg(
        F.expr("count(*) AS calls"),
        F.count_if(~is_probability()).alias("failures"),
        F.expr("count(latency_ms) AS timed"),
    )
    percentiles = (
        f"min(latency) FILTER (WHERE timed > 0 AND 100 * timed_so_far >= {percent} * timed_total) "
        f"AS p{percent}_ms"
        for percent in LATENCY_PERCENTILES
    )
    return (
        with_running_totals(histogram, group_cols, "latency", ["timed"])
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(calls) AS calls"),
            F.expr("sum(failures) AS failures"),
            F.expr("sum(failures) / sum(calls) AS failure_rate"),
            *map(F.expr, percentiles),
            F.expr("max(latency) FILTER (WHERE timed > 0) AS max_ms"),
        )
    )


def sliding_health(
    calls: DataFrame, length: str = "1 hour", step: str = "15 minutes"
) -> DataFrame:
    """Aggregate calls, failures and latency per model name over sliding windows and flag outages.

    Supports both streaming and batch DataFrames.
    """
    windows = calls.groupBy("model_name", F.window("predicted_at", length, step)).agg(
        F.expr("count(*) AS calls"),
        F.count_if(~is_probability()).alias("failures"),
        F.expr("avg(latency_ms) AS mean_latency_ms"),
        F.expr("max(latency_ms) AS max_latency_ms"),
    )
    high_failure_rate = (
        f"failures * {OUTAGE_SHARE.denominator} >= calls * {OUTAGE_SHARE.numerator}"
    )
    return windows.selectExpr(
        "model_name",
        "window.start AS window_start",
        "* EXCEPT (model_name, window)",
        f"failures >= {OUTAGE_FAILURES} AND {high_failure_rate} AS is_outage",
    )


def accuracy_alerts(
    df: DataFrame,
    recent_days: int = 7,
    min_rows: int = 30,
    margin: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return one alert per model name and range of consecutive dates with degraded accuracy.

    A date is degraded if accuracy over the last ``recent_days`` is more than ``margin`` below that
    of all earlier data, each with at least ``min_rows`` rows. Windows run over one row per date.
    """
    daily_df = df.groupBy("model_name", utc_date("predicted_at").alias("active")).agg(
        F.expr("count(*) AS seen"), F.expr("count_if(is_correct) AS hits")
    )
    next_date = "lead(active) OVER (PARTITION BY model_name ORDER BY active)"
    date_spine = daily_df.selectExpr(
        "*", f"nvl({next_date} - 1, active) AS quiet_until"
    ).selectExpr("*", "explode(sequence(active, quiet_until)) AS date")
    window = "PARTITION BY model_name ORDER BY date"
    frames = {
        "recent": f"ROWS {recent_days - 1} PRECEDING",
        "past": f"ROWS BETWEEN UNBOUNDED PRECEDING AND {recent_days} PRECEDING",
    }
    sums = date_spine.selectExpr(
        "model_name",
        "date",
        *(
            f"sum(IF(date = active, {metric}, 0)) OVER ({window} {frame}) AS {period}_{metric}"
            for period, frame in frames.items()
            for metric in ("seen", "hits")
        ),
    )
    degraded_df = sums.filter(
        f"recent_seen >= {min_rows} AND past_seen >= {min_rows}"
    ).filter(
        ratio_drop_exceeds(
            ("recent_hits", "recent_seen"), ("past_hits", "past_seen"), margin
        )
    )
    streaks = degraded_df.selectExpr(
        "*", f"date - row_number() OVER ({window}) AS stretch"
    )
    alerts = streaks.groupBy("model_name", "stretch").agg(
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("INT(count(*)) AS day_count"),
        F.expr("min(recent_hits / recent_seen) AS lowest_accuracy"),
    )
    return alerts.drop("stretch")

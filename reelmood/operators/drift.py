"""Drift metrics for features, predictions and vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.dates import utc_month, utc_week
from reelmood.functions.literals import sql_double, sql_doubles
from reelmood.functions.text import words
from reelmood.functions.vectors import FEATURE_WIDTH, feature_name
from reelmood.operators.joins import broadcast_if_small
from reelmood.operators.ranking import with_running_totals
from reelmood.workspace import materialize

BINS = 10

# Lower bound on bin proportions, to avoid log(0) for empty bins.
SHARE_FLOOR = 0.0001

# A population stability index (PSI) above this limit counts as drift. Live alerts also require a
# minimum row count, because sampling noise inflates the PSI of small samples.
PSI_LIMIT = 0.2
MIN_ALERT_ROWS = 100

DASHBOARD_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


@dataclass(frozen=True)
class Baseline:
    """The distribution of the training features, as decile bins.

    Attributes:
        rows: The number of training vectors. An empty baseline cannot be used for comparison.
        edges: For each feature, its nine deciles. A value's bin is the number of edges below it.
        shares: For each feature, the proportion of vectors in each of the ten bins.
    """

    rows: int
    edges: Sequence[Sequence[float]]
    shares: Sequence[Sequence[float]]

    def counts_above(self, features_col: str = "features") -> Column:
        """Return an aggregate that counts the values above each bin edge of each feature.

        The counts can be summed across batches and then passed to :meth:`max_psi`.
        """
        count_exprs = (
            f"count_if({features_col}[{position}] > {sql_double(edge)})"
            for position, edges in enumerate(self.edges)
            for edge in edges
        )
        return F.expr(f"array({', '.join(count_exprs)})")

    def max_psi(self, num_rows: int, counts_above: Sequence[int]) -> float | None:
        """Return the maximum PSI across features, or None if the sample or baseline is empty."""
        if not (num_rows and self.rows):
            return None
        shares_above = np.reshape(counts_above, (FEATURE_WIDTH, BINS - 1)) / num_rows
        actual = np.maximum(-np.diff(shares_above, prepend=1, append=0), SHARE_FLOOR)
        expected = np.maximum(self.shares, SHARE_FLOOR)
        return float(
            ((actual - expected) * np.log(actual / expected)).sum(axis=1).max()
        )


def fit_baseline(vectors: DataFrame) -> Baseline:
    """Compute the exact deciles of the rounded sentiment scores in ``features``.

    Each score has at most 20,001 distinct values, which bounds the size of the window sort.
    """
    histogram = _explode_features(vectors).groupBy("position", "value").count()
    decile_rows = (
        histogram.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY position ORDER BY value) AS reached",
            "sum(count) OVER (PARTITION BY position) AS total",
        )
        .filter(f"{BINS} * reached DIV total > {BINS} * (reached - count) DIV total")
        .collect()
    )
    if not decile_rows:
        return Baseline(
            0, [[0.0] * (BINS - 1)] * FEATURE_WIDTH, [[0.0] * BINS] * FEATURE_WIDTH
        )
    total = decile_rows[0].total
    edges = []
    shares = []
    for position in range(FEATURE_WIDTH):
        cdf_points = sorted(
            (row.reached, row.value) for row in decile_rows if row.position == position
        )
        deciles = [
            next(p for p in cdf_points if BINS * p[0] >= k * total)
            for k in range(1, BINS)
        ]
        bounds = [0, *(cumulative_count for cumulative_count, _ in deciles), total]
        edges.append([value for _, value in deciles])
        shares.append([(high - low) / total for low, high in pairwise(bounds)])
    return Baseline(total, edges, shares)


def feature_drift(
    vectors: DataFrame,
    baseline: Baseline,
    group_cols: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Compute the PSI of each ``feature`` in each group against the baseline.

    Groups with at least ``min_rows`` vectors are flagged as ``drifted`` if ``psi`` exceeds the limit.
    This is a single aggregation with the baseline inlined as literals, so it supports streaming.
    """

    def build_lookup_sql(table: Sequence[Sequence[float]], index: int) -> str:
        return f"{sql_doubles(row[index] for row in table)}[position]"

    bin_expr = " + ".join(
        f"INT(value > {build_lookup_sql(baseline.edges, k)})" for k in range(BINS - 1)
    )
    counts = (
        _explode_features(vectors, group_cols)
        .selectExpr("*", f"{bin_expr} AS bin_no")
        .groupBy(*group_cols, "position")
        .agg(
            F.expr("count(*) AS requests"),
            *(F.expr(f"sum(INT(bin_no = {k})) AS bin{k}") for k in range(BINS)),
        )
    )
    psi_terms = []
    for k in range(BINS):
        actual = f"greatest(bin{k} / requests, {SHARE_FLOOR}D)"
        expected = f"greatest({build_lookup_sql(baseline.shares, k)}, {SHARE_FLOOR}D)"
        psi_terms.append(f"({actual} - {expected}) * ln({actual} / {expected})")
    # Every group has at least one request, so an empty baseline produces an empty result.
    comparable = counts if baseline.rows else counts.filter("requests = 0")
    return comparable.select(
        *group_cols,
        feature_name("position").alias("feature"),
        "requests",
        F.expr(" + ".join(psi_terms)).alias("psi"),
    ).selectExpr("*", f"requests >= {min_rows} AND psi > {PSI_LIMIT}D AS drifted")


def feature_quantiles(
    vectors: DataFrame,
    group_cols: Sequence[str],
    percents: Sequence[int] = DASHBOARD_PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per feature and group, with rank error at most 1 / ``accuracy``."""
    fractions = sql_doubles(percent / 100 for percent in percents)
    quantiles = (
        _explode_features(vectors, group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(
                f"percentile_approx(value, {fractions}, {accuracy}) AS quantile_value"
            ),
        )
        .withColumn("pct", F.lit(list(percents)))
    )
    return quantiles.select(
        *group_cols,
        feature_name("position").alias("feature"),
        "requests",
        F.inline(F.arrays_zip("pct", "quantile_value")),
    ).select(*group_cols, "feature", "pct", "requests", "quantile_value")


def prediction_drift(predictions: DataFrame) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov distance for each model name.

    Each distinct probability is counted for its own week, and again as the next week's ``earlier``
    sample. One running total then yields both empirical CDFs at every value in either sample.
    """
    group_cols = ["model_name", "week_start"]
    stacked = predictions.withColumn("monday", utc_week("predicted_at")).selectExpr(
        "model_name",
        "probability",
        "stack(2, monday, 1, monday + 7, 0) AS (week_start, is_own)",
    )
    counts = stacked.groupBy(*group_cols, "probability").agg(
        F.expr("sum(is_own) AS own"), F.expr("sum(1 - is_own) AS earlier")
    )
    cdf_diff = "abs(own_so_far / own_total - try_divide(earlier_so_far, earlier_total))"
    return (
        with_running_totals(counts, group_cols, "probability", ["own", "earlier"])
        .filter("own_total > 0")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(own) AS predictions"),
            F.expr("sum(own * probability) / sum(own) AS mean_probability"),
            F.expr(f"max({cdf_diff}) AS ks_distance"),
        )
    )


def vocabulary_drift(texts: DataFrame, timestamp_col: str) -> DataFrame:
    """Compute monthly word counts, new words and Jensen-Shannon divergence from the first month.

    A word found in only one of the two months contributes exactly its relative frequency to the
    sum. Only shared words need their own term, which avoids joining every month to the first
    month's full vocabulary.
    """
    monthly_texts = texts.filter(f"{timestamp_col} IS NOT NULL").withColumn(
        "month_start", utc_month(timestamp_col)
    )
    monthly_words = monthly_texts.select(
        "month_start", F.explode(words("text")).alias("word")
    )
    counts = materialize(
        monthly_words.groupBy("month_start", "word").count(), "monthly_words"
    )
    monthly_totals = counts.groupBy("month_start").agg(
        F.expr("sum(count) AS word_count")
    )
    baseline_month, baseline_count = monthly_totals.orderBy("month_start").first() or (
        "1970-01-01",
        1,
    )

    word_window = "OVER (PARTITION BY word)"
    frequencies = (
        counts.selectExpr(
            "*",
            f"month_start = min(month_start) {word_window} AS is_new",
            f"max(IF(month_start = DATE '{baseline_month}', count, 0)) {word_window} AS count_then",
        )
        .join(broadcast_if_small(monthly_totals), "month_start")
        .selectExpr(
            "*", "count / word_count AS p", f"count_then / {baseline_count} AS q"
        )
    )
    shared_term = (
        "sum(IF(q > 0, p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q)), 0D))"
    )
    unshared_term = f"sum(IF(q > 0, 0, count)) / word_count + (1 - sum(count_then) / {baseline_count})"
    return frequencies.groupBy("month_start", "word_count").agg(
        F.expr("count(*) AS distinct_words"),
        F.expr("count_if(is_new) AS new_words"),
        F.expr(
            f"least(greatest(({shared_term} + {unshared_term}) / 2, 0D), 1D) AS divergence"
        ),
    )


def _explode_features(vectors: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    return vectors.selectExpr(
        *keep_cols, "posexplode_outer(features) AS (position, value)"
    )

"""Evaluation metrics for a binary classifier.

The input of each report has a ``probability`` and a ``label`` of 0 or 1. Metrics are grouped by the
``by`` columns. Each report starts by pre-aggregating a group to a few counts, so it tolerates
heavily skewed groups.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.outcomes import ratio_drop_exceeds, predicted_class
from reelmood.operators.joins import broadcast_if_small
from reelmood.operators.keys import latest_per_key
from reelmood.operators.ranking import with_running_totals, top_per_group
from reelmood.workspace import materialize

SERVED_VERSION = ("model_name", "model_version")

# Maps each confusion matrix cell to its (true label, predicted class).
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def attach_feedback(
    predictions: DataFrame, feedback: DataFrame, keep_unjudged: bool = False
) -> DataFrame:
    """Add ``predicted_class``, the latest ``label`` and ``labelled_at``, and ``is_correct``.

    Feedback is first deduplicated to one row per prediction, so the join is one-to-one.
    """
    labels = latest_per_key(
        feedback.select("prediction_id", "feedback_id", "label", "labelled_at"),
        ["prediction_id"],
        ["labelled_at", "feedback_id"],
    )
    return (
        predictions.select("*", predicted_class())
        .join(
            labels.drop("feedback_id"),
            "prediction_id",
            "left" if keep_unjudged else "inner",
        )
        .selectExpr("*", "predicted_class = label AS is_correct")
    )


def confusion_counts(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its ``tn``, ``fp``, ``fn`` and ``tp`` counts."""
    classified_df = labelled_df.select(*by, "label", predicted_class())
    return classified_df.groupBy(*by).agg(
        *(
            F.expr(
                f"count_if(label = {label} AND predicted_class = {predicted}) AS {cell}"
            )
            for cell, (label, predicted) in _CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``predictions`` per ``label`` and ``predicted_class``, including empty cells."""
    cells = ", ".join(
        f"{label}L, {pred}, {cell}" for cell, (label, pred) in _CONFUSION_CELLS.items()
    )
    return confusion_counts(labelled_df, by).selectExpr(
        *by,
        f"stack({len(_CONFUSION_CELLS)}, {cells}) AS (label, predicted_class, predictions)",
    )


def classification_report(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, accuracy and macro/weighted averages."""
    per_class = []
    for label, correct, false_neg, false_pos in (
        (0, "tn", "fp", "fn"),
        (1, "tp", "fn", "fp"),
    ):
        per_class += [
            f"{_safe_ratio_sql(correct, f'{correct} + {false_pos}')} AS precision{label}",
            f"{_safe_ratio_sql(correct, f'{correct} + {false_neg}')} AS recall{label}",
            f"{_f1_sql(correct)} AS f{label}",
            f"{correct} + {false_neg} AS support{label}",
        ]
    total = "(support0 + support1)"
    report_rows = {
        "0": ("{0}0", "support0"),
        "1": ("{0}1", "support1"),
        "accuracy": (f"(tp + tn) / {total}", total),
        "macro avg": ("({0}0 + {0}1) / 2", total),
        "weighted avg": ("({0}0 * support0 + {0}1 * support1) / " + total, total),
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(map(template.format, ('precision', 'recall', 'f')))}, {support}"
        for name, (template, support) in report_rows.items()
    )
    columns = "report_row, precision_value, recall_value, f1_value, support"
    metrics = (
        confusion_counts(labelled_df, by)
        .selectExpr("*", *per_class)
        .filter(f"{total} > 0")
    )
    return metrics.selectExpr(
        *by, f"stack({len(report_rows)}, {stack_args}) AS ({columns})"
    )


def threshold_sweep(labelled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy and F1 at each whole-percent threshold and flag the best.

    Each row is counted once, at the lowest threshold that classifies it as negative. Cumulative
    sums over the 101 thresholds then give all the confusion matrices.
    """
    rounded_pct = "rint(probability * 100)"
    bucket = f"CAST({rounded_pct} AS INT) + INT(probability > {rounded_pct} / 100) AS threshold_pct"
    counts = (
        labelled_df.groupBy(*by, F.expr(bucket))
        .agg(
            F.expr(
                "struct(count_if(label = 1) AS ones, count_if(label = 0) AS zeros) AS labels"
            )
        )
        .groupBy(*by)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(threshold_pct, labels))) AS turning"
            )
        )
    )
    partition = f"PARTITION BY {', '.join(by)}"
    pos_sum, neg_sum = (
        f"sum(nvl(turning[threshold_pct].{name}, 0))" for name in ("ones", "zeros")
    )
    sweep_df = counts.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    ).selectExpr(
        *by,
        "threshold_pct",
        f"{pos_sum} OVER ({partition}) - {pos_sum} OVER ({partition} ORDER BY threshold_pct) AS tp",
        f"{neg_sum} OVER ({partition}) - {neg_sum} OVER ({partition} ORDER BY threshold_pct) AS fp",
        f"{pos_sum} OVER ({partition} ORDER BY threshold_pct) AS fn",
        f"{neg_sum} OVER ({partition} ORDER BY threshold_pct) AS tn",
    )
    order_by = "tp + tn DESC, abs(threshold_pct - 50), threshold_pct"
    return sweep_df.selectExpr(
        "*",
        "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
        f"{_f1_sql('tp')} AS f1",
        f"row_number() OVER ({partition} ORDER BY {order_by}) = 1 AS is_best",
    )


def roc_auc(labelled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC: the probability a positive outranks a negative (ties count half)."""
    counts = labelled_df.groupBy(*by, "probability").agg(
        F.expr("count_if(label = 1) AS ones"), F.expr("count_if(label = 0) AS zeros")
    )
    twice_u_stat = "sum(CAST(ones AS DECIMAL(18, 0)) * (2 * zeros_so_far - zeros))"
    return (
        with_running_totals(counts, by, "probability", ["zeros"])
        .groupBy(*by)
        .agg(
            F.expr("sum(ones) AS positives"),
            F.expr("sum(zeros) AS negatives"),
            F.expr(
                f"try_divide(DOUBLE({twice_u_stat}), 2D * sum(ones) * sum(zeros)) AS auc"
            ),
        )
    )


def calibration_bins(
    labelled_df: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean probability and positive rate per equal-width bin, plus calibration error."""
    bin_expr = " + ".join(
        f"INT(probability >= {edge / bins}D)" for edge in range(1, bins)
    )
    binned_df = labelled_df.groupBy(*by, F.expr(f"{bin_expr} AS bin_no")).agg(
        F.expr("count(*) AS predictions"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr("avg(label) AS positive_share"),
    )
    window = f"OVER (PARTITION BY {', '.join(by)})"
    abs_err = f"sum(predictions * abs(mean_probability - positive_share)) {window}"
    return binned_df.selectExpr(
        "*", f"{abs_err} / sum(predictions) {window} AS calibration_error"
    )


def bootstrap_f1(
    labelled_df: DataFrame, by: Sequence[str], resamples: int = 20_000, seed: int = 42
) -> DataFrame:
    """Compute the F1 of class 1 with its 95% bootstrap confidence interval.

    F1 depends on a resample only through its confusion counts, which follow a multinomial
    distribution. The counts are therefore sampled directly, without replicating any rows.
    """

    @F.arrow_udf("array<double>")
    def f1_ci(matrices: pa.Array) -> pa.Array:
        intervals = []
        for cells in matrices.to_pylist():
            probs = np.array(cells) / sum(cells)
            _, fp, fn, tp = (
                np.random.default_rng(seed).multinomial(sum(cells), probs, resamples).T
            )
            scores = 2 * tp / np.maximum(2 * tp + fp + fn, 1)
            intervals.append(np.percentile(scores, [2.5, 97.5]))
        return pa.array(intervals, pa.list_(pa.float64()))

    counts = confusion_counts(labelled_df, by).withColumn(
        "ends", f1_ci(F.array(*_CONFUSION_CELLS))
    )
    return counts.selectExpr(
        *by,
        "tp + fp + fn + tn AS judged",
        f"{_f1_sql('tp')} AS f1",
        "ends[0] AS f1_low",
        "ends[1] AS f1_high",
    )


def paired_comparison(paired_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare ``new_probability`` with ``old_probability`` on the same rows.

    ``fixed`` and ``broken`` count the rows labelled 0 or 1 that only the new, or only the old,
    model classifies correctly. ``z_score`` is McNemar's statistic and is significant beyond +/-2.
    """
    classified_df = paired_df.select(
        "*",
        predicted_class("old_probability").alias("old_class"),
        predicted_class("new_probability").alias("new_class"),
    )
    counts = classified_df.groupBy(*by).agg(
        F.expr("count(*) AS requests"),
        F.expr("avg(abs(new_probability - old_probability)) AS mean_shift"),
        F.expr("count_if(old_class <> new_class) AS flipped"),
        F.expr("count_if(old_class <> new_class AND label = new_class) AS fixed"),
        F.expr("count_if(old_class <> new_class AND label = old_class) AS broken"),
    )
    return counts.selectExpr(
        "*", "try_divide(fixed - broken, sqrt(fixed + broken)) AS z_score"
    )


def worst_errors(
    labelled_df: DataFrame, by: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the most confident errors in :func:`attach_feedback` output, with ``error_rank``."""
    order_by = "round(abs(label - probability), 9) DESC, prediction_id"
    return top_per_group(
        labelled_df.filter("NOT is_correct"), by, order_by, top_n, "error_rank"
    )


def slice_accuracy(
    partial_counts: DataFrame,
    by: Sequence[str],
    slice_by: str,
    min_rows: int = 10,
    margin: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Compute slice and group accuracy from partial counts of ``judged`` and ``errors``.

    ``is_weak`` flags slices of at least ``min_rows`` rows more than ``margin`` below their group.
    """
    sums = [F.expr("sum(judged) AS judged"), F.expr("sum(errors) AS errors")]
    slices = materialize(partial_counts.groupBy(*by, slice_by).agg(*sums), "slices")
    group_totals = slices.groupBy(*by).agg(
        F.expr("sum(judged) AS all_judged"), F.expr("sum(judged - errors) AS all_right")
    )
    is_low = ratio_drop_exceeds(
        ("judged - errors", "judged"), ("all_right", "all_judged"), margin
    )
    return slices.join(broadcast_if_small(group_totals), list(by)).select(
        *slices.columns,
        F.expr("(judged - errors) / judged AS accuracy"),
        F.expr("all_right / all_judged AS model_accuracy"),
        (F.expr(f"judged >= {min_rows}") & is_low).alias("is_weak"),
    )


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _f1_sql(correct_col: str) -> str:
    return _safe_ratio_sql(f"2 * {correct_col}", f"2 * {correct_col} + fp + fn")

"""Labels, predicted classes and per-row loss of a binary classifier."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Clip probabilities this far from 0 and 1 so log loss stays finite for confident wrong predictions.
PROBABILITY_CLIP = 1e-7


def is_binary_label(label: str = "label") -> Column:
    """Check whether a label is 0 or 1, as opposed to null, -1 or a star rating."""
    return F.expr(f"{label} IN (0, 1)")


def is_probability(probability: str = "probability") -> Column:
    """Check whether a served prediction is in [0, 1]. Null and NaN return false."""
    return F.expr(
        f"{probability} IS NOT NULL AND {probability} >= 0 AND {probability} <= 1"
    )


def predicted_class(probability: str = "probability") -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0. Nulls propagate."""
    return F.expr(
        f"CAST({probability} > {DECISION_THRESHOLD}D AS INT) AS predicted_class"
    )


def class_name(label: Column) -> Column:
    """Map 0 to 'Negative' and any other number to 'Positive'. Nulls propagate."""
    return F.when(label == 0, "Negative").when(label != 0, "Positive")


def log_loss(label: str = "label", probability: str = "probability") -> Column:
    """Return the per-row binary cross-entropy, or null if the label is not 0 or 1."""
    clipped = (
        f"least(greatest({probability}, {PROBABILITY_CLIP}D), 1 - {PROBABILITY_CLIP}D)"
    )
    return F.expr(
        f"-ln(CASE {label} WHEN 1 THEN {clipped} WHEN 0 THEN 1 - {clipped} END)"
    )


def ratio_drop_exceeds(
    ratio: tuple[str, str], baseline: tuple[str, str], threshold: Fraction
) -> Column:
    """Check whether ``ratio`` is more than ``threshold`` below ``baseline``.

    Each ratio is a (count, total) pair. The counts are cross-multiplied as high-precision decimals,
    so rounding error never flags a drop of exactly ``threshold``.
    """
    count, total, baseline_count, baseline_total = (
        f"CAST({c} AS DECIMAL(16, 0))" for c in (*ratio, *baseline)
    )
    scaled_drop = f"{baseline_count} * {total} - {count} * {baseline_total}"
    return F.expr(
        f"({scaled_drop}) * {threshold.denominator} > {total} * {baseline_total} * {threshold.numerator}"
    )

"""Expressions for the four-element feature vector used as classifier input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_NAMES = ("neg", "neu", "pos", "compound")
FEATURE_WIDTH = len(FEATURE_NAMES)
SCORE_COLUMNS = tuple(f"sentiment_{name}" for name in FEATURE_NAMES)


def score_vector() -> Column:
    """Assemble the four sentiment columns into an unscaled ``features`` array."""
    return F.array(*SCORE_COLUMNS).alias("features")


def feature_name(position: str) -> Column:
    """Return the feature name at a zero-based position in the vector."""
    return F.expr(f"array{FEATURE_NAMES}[{position}]")


def sql_finite_vector(array: str, width: int) -> str:
    """Build a non-null SQL predicate checking that an array is exactly ``width`` finite numbers."""
    all_finite = f"forall({array}, number -> abs(number) < double('infinity'))"
    return f"coalesce(size({array}) = {width} AND {all_finite}, false)"


def is_valid_vector(features: str = "features") -> Column:
    """Check whether a feature vector can be scored. Sentiment score ranges are not validated."""
    return F.expr(sql_finite_vector(features, FEATURE_WIDTH))

"""Seeded splits have exact sizes and do not depend on input partitioning."""

import pytest

from reelmood.errors import InsufficientDataError
from reelmood.operators.splits import assign_fold, is_held_out
from reelmood.plans import features
from tests.support import get_physical_plan, tuples


def folded(df, **options):
    return df.withColumn("fold", assign_fold(df, "id", **options))


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(5, [1] * 5), (103, [21, 21, 21, 20, 20]), (400_001, [80_001] + [80_000] * 4)],
)
def test_fold_sizes(spark, count, sizes):
    counts_df = folded(spark.range(count)).groupBy("fold").count()
    assert tuples(counts_df) == list(enumerate(sizes, start=1))


@pytest.mark.parametrize(("count", "held"), [(0, 0), (1, 1), (15, 3), (103, 21)])
def test_holdout_size(spark, count, held):
    df = spark.range(count)
    assert df.filter(is_held_out(df, "id")).count() == held


def test_fold_assignment_is_seeded_and_independent_of_partitioning(spark):
    df = spark.range(-500, 500)
    assignments = tuples(folded(df))
    assert tuples(folded(df.repartition(7))) == assignments
    assert tuples(folded(df, seed=7)) != assignments
    folds = [fold for _, fold in assignments]
    assert set(folds[:50]) == set(folds[::5]) == {1, 2, 3, 4, 5}
    assert "Exchange" not in get_physical_plan(folded(df))


def test_rejects_fewer_rows_than_folds(spark):
    with pytest.raises(InsufficientDataError):
        folded(spark.range(4))


def test_review_splits_cover_the_training_set(spark, awkward_dir):
    expected = tuples(features.training_set(spark, awkward_dir), "review_id", "label")
    split_df = features.holdout_split(spark, awkward_dir)
    assert (
        tuples(features.kfold_split(spark, awkward_dir), "review_id", "label")
        == expected
    )
    assert tuples(split_df, "review_id", "label") == expected
    assert split_df.filter("side = 'test'").count() == -(-len(expected) // 5)

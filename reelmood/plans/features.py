"""Queries for the feature table and the training data derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.vectors import SCORE_COLUMNS, score_vector
from reelmood.jobs.datasets import load_labelled_vectors, scored, load_split_vectors
from reelmood.jobs.features import refresh_feature_table, upsert_feature_table
from reelmood.jobs.history import FeatureHistory
from reelmood.jobs.uploads import features_from_uploads
from reelmood.operators import profiles
from reelmood.operators.joins import find_hot_keys, salted_lookup
from reelmood.operators.splits import assign_fold, is_held_out
from reelmood.plans import scratch
from reelmood.plans.evaluation import judged_predictions
from reelmood.sources.inputs import input_path, read_input
from reelmood.sources.lexicon import read_lexicon
from reelmood.sources.reviews import (
    TEST,
    distinct_reviews,
    read_raw_reviews,
    read_labelled_reviews,
    read_reviews,
)
from reelmood.sources.traffic import read_calls
from reelmood.workspace import materialize, new_scratch_path


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training split's feature table: scores, label and padded word IDs per review."""
    return scratch.create_scratch_feature_table(spark, data_dir).read()


def feature_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the feature table from the edited corpus, rebuilding the vocabulary."""
    existing_table = scratch.create_scratch_feature_table(spark, data_dir)
    return refresh_feature_table(
        spark, data_dir, existing_table.location, existing_table.name
    ).read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all review edits into the feature table, preserving existing word IDs."""
    existing_table = scratch.create_scratch_feature_table(spark, data_dir)
    return upsert_feature_table(spark, data_dir, existing_table.location).read()


def ingest_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads into the corpus and build a feature table from its training reviews."""
    landing_path = input_path(data_dir, "review_uploads")
    lexicon = read_lexicon(spark, data_dir)
    corpus_path = new_scratch_path(spark, "corpus")
    table_name = scratch.unique_table_name(spark)
    return features_from_uploads(
        spark, landing_path, corpus_path, table_name, lexicon
    ).read()


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each training review's scores and label."""
    table_name = scratch.unique_table_name(spark, "feature_history")
    history = FeatureHistory(
        spark, new_scratch_path(spark, "feature_history"), table_name
    )
    edits = read_input(spark, data_dir, "review_edits")
    history.rebuild(
        read_raw_reviews(spark, data_dir), edits, read_lexicon(spark, data_dir)
    )
    return history.read()


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each serving call to its review's features in the feature table."""
    table = scratch.create_scratch_feature_table(spark, data_dir).read()
    features = table.selectExpr("review_id", "true AS stored", *SCORE_COLUMNS, "labels")
    calls = read_calls(spark, data_dir).select("prediction_id", "review_id")
    hot_keys = find_hot_keys(calls, "review_id")
    return salted_lookup(
        calls, features, "review_id", "prediction_id", hot_keys
    ).selectExpr(
        "prediction_id",
        "review_id",
        "stored IS NOT NULL AS is_found",
        *SCORE_COLUMNS,
        "labels"
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sentiment score's distribution and label correlation per split."""
    scores = scored(read_reviews(spark, data_dir), data_dir, "split", "label")
    return profiles.profile_features(scores, "split")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and label of each training review labelled 0 or 1."""
    return load_labelled_vectors(spark, data_dir)


def training_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, feature count and class balance of the training data."""
    return profiles.training_shape(load_split_vectors(spark, data_dir))


def retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retraining examples from non-test reviews, labelled with their latest feedback."""
    feedback_labels = (
        judged_predictions(spark, data_dir)
        .groupBy("review_id")
        .agg(
            F.expr("max_by(label, struct(labelled_at, prediction_id)) AS verdict"),
            F.expr("count(*) AS judged"),
        )
    )
    reviews = distinct_reviews(
        read_raw_reviews(spark, data_dir).filter(F.col("split") != TEST)
    )
    reviews_with_feedback = reviews.join(feedback_labels, "review_id")
    return scored(reviews_with_feedback, data_dir, "label", "verdict", "judged").select(
        "review_id",
        score_vector(),
        F.col("verdict").alias("label"),
        "judged",
        F.expr("label <=> 1 - verdict AS contradicts_corpus"),
    )


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled training reviews into five reproducible random folds of exact sizes."""
    reviews = _labelled_ids(spark, data_dir)
    return reviews.withColumn("fold", assign_fold(reviews, "review_id"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled training reviews reproducibly, holding out exactly 20% for testing."""
    reviews = _labelled_ids(spark, data_dir)
    split_col = F.when(is_held_out(reviews, "review_id"), "test").otherwise("train")
    return reviews.withColumn("side", split_col)


def _labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_reviews = read_labelled_reviews(spark, data_dir).select(
        "review_id", "label"
    )
    return materialize(labelled_reviews, "labelled_ids")

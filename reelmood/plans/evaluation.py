"""Queries that evaluate each served model version's predictions against label feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators import evaluation
from reelmood.operators.evaluation import SERVED_VERSION
from reelmood.operators.joins import broadcast_if_small
from reelmood.sources.reviews import distinct_reviews, read_raw_reviews
from reelmood.sources.traffic import read_feedback, read_predictions
from reelmood.workspace import materialize


def judged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served predictions that have feedback, with the latest label and a correctness flag."""
    predictions = read_predictions(spark, data_dir).select(
        "prediction_id", "review_id", *SERVED_VERSION, "predicted_at", "probability"
    )
    return evaluation.attach_feedback(predictions, read_feedback(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's predictions by true and predicted class."""
    return evaluation.confusion_matrix(
        judged_predictions(spark, data_dir), SERVED_VERSION
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.classification_report(
        judged_predictions(spark, data_dir), SERVED_VERSION
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each version at thresholds in 1% steps and flag the most accurate threshold."""
    return evaluation.threshold_sweep(
        judged_predictions(spark, data_dir), SERVED_VERSION
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each version."""
    return evaluation.roc_auc(judged_predictions(spark, data_dir), SERVED_VERSION)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's predicted probabilities with the observed positive rate per bin."""
    return evaluation.calibration_bins(
        judged_predictions(spark, data_dir), SERVED_VERSION
    )


def bootstrap_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's F1 with a 95% bootstrap confidence interval."""
    return evaluation.bootstrap_f1(judged_predictions(spark, data_dir), SERVED_VERSION)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's 20 most confident misclassifications, with review text if readable."""
    top_errors = evaluation.worst_errors(
        judged_predictions(spark, data_dir), SERVED_VERSION
    )
    columns = [
        *SERVED_VERSION,
        "error_rank",
        "prediction_id",
        "review_id",
        "probability",
        "label",
    ]
    errors = materialize(top_errors.select(columns), "worst_errors")
    # Filter the corpus by these few IDs during the scan to avoid shuffling unrelated review text.
    error_review_ids = broadcast_if_small(errors.select("review_id"))
    raw_reviews = read_raw_reviews(spark, data_dir).filter("text IS NOT NULL")
    texts = distinct_reviews(
        raw_reviews.join(error_review_ids, "review_id", "left_semi")
    ).select("review_id", "text")
    return errors.join(texts, "review_id", "left").select(*columns, "text")


def film_slice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model name and film, flagging films where it clearly underperforms."""
    counts_per_review = (
        judged_predictions(spark, data_dir)
        .groupBy("model_name", "review_id")
        .agg(F.expr("count(*) AS judged"), F.expr("count_if(NOT is_correct) AS errors"))
    )
    films = (
        read_raw_reviews(spark, data_dir)
        .filter("film_id IS NOT NULL")
        .select("review_id", "film_id")
    )
    counts_with_film = counts_per_review.join(
        films.dropDuplicates(["review_id"]), "review_id"
    )
    return evaluation.slice_accuracy(counts_with_film, ["model_name"], "film_id")

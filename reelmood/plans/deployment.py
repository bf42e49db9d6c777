"""Queries for model registration, deployment and scoring."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.outcomes import is_binary_label
from reelmood.functions.vectors import score_vector
from reelmood.jobs import deployment, scoring
from reelmood.jobs.datasets import load_labelled_vectors, scored, load_split_vectors
from reelmood.operators.attribution import explain_predictions, mean_vector
from reelmood.plans import scratch
from reelmood.sources.registry import Registry
from reelmood.sources.reviews import TEST, TRAIN, read_reviews
from reelmood.sources.traffic import read_requests, read_valid_requests
from reelmood.workspace import materialize, new_scratch_path


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register finished runs, rejecting invalid ones, and return all model versions."""
    return deployment.register_models(scratch.copy_registry(spark, data_dir))


def model_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the model for each name and stage loads and scores a fixed input."""
    return scoring.smoke_check(Registry.read(spark, data_dir))


def score_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the Production model."""
    registry = Registry.read(spark, data_dir)
    return scoring.score_requests(
        spark, data_dir, new_scratch_path(spark, "request_scores"), registry
    )


def score_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model it specifies, or report why it cannot be scored."""
    requests = read_requests(spark, data_dir)
    return scoring.score_as_requested(requests, Registry.read(spark, data_dir))


def score_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the model that was in Production at request time."""
    return scoring.score_as_of(
        read_valid_requests(spark, data_dir), Registry.read(spark, data_dir)
    )


def review_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all readable reviews with the Production model and return the predictions table."""
    registry = Registry.read(spark, data_dir)
    return scoring.score_reviews(
        spark, data_dir, new_scratch_path(spark, "review_scores"), registry
    )


def prediction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for the Production model's prediction on each review.

    The baseline is the mean feature vector of the labelled training set.
    """
    reviews = read_reviews(spark, data_dir)
    scores = materialize(scored(reviews, data_dir, "split", "label"), "scores")
    vectors = scores.select("*", score_vector())
    training_set = vectors.filter(is_binary_label()).filter(f"split = '{TRAIN}'")
    model = Registry.read(spark, data_dir).load()
    model_inputs = vectors.selectExpr(
        "review_id", f"{model.version}L AS model_version", "features"
    )
    return explain_predictions(model_inputs, model.network, mean_vector(training_set))


def evaluate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy for each valid model version on the same labelled requests."""
    examples = read_valid_requests(spark, data_dir, labelled=True)
    return deployment.evaluate_versions(examples, Registry.read(spark, data_dir))


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live predictions each Staging model would flip, fix and break, by week."""
    requests = read_valid_requests(spark, data_dir)
    return deployment.shadow_comparison(requests, Registry.read(spark, data_dir))


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Staging model with Production on the test split and report promotion results."""
    examples = load_labelled_vectors(spark, data_dir, TEST)
    store = scratch.copy_registry(spark, data_dir)
    return deployment.promote_challengers(
        examples, store, new_scratch_path(spark, "promotions")
    )


def train_register_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full release from raw reviews to Production and return the test split predictions."""
    run = scratch.run(spark, scratch.copy_registry(spark, data_dir))
    location = new_scratch_path(spark, "release")
    return deployment.train_and_release(
        data_dir, run, location, scratch.unique_table_name(spark)
    )


def drift_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on drift and compare the old and new models on the latest labelled requests.

    Returns no rows if no drift is detected.
    """
    return deployment.retrain_on_drift(
        materialize(load_split_vectors(spark, data_dir), "vectors"),
        read_valid_requests(spark, data_dir),
        scratch.run(spark, scratch.copy_registry(spark, data_dir)),
        new_scratch_path(spark, "drift_decision"),
    )

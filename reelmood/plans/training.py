"""Queries that train models."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.outcomes import predicted_class
from reelmood.jobs import baselines, training
from reelmood.jobs.datasets import load_labelled_vectors, load_split_vectors
from reelmood.jobs.finetuning import finetune
from reelmood.plans import scratch
from reelmood.sources.registry import Registry
from reelmood.sources.reviews import TEST, TRAIN, read_reviews
from reelmood.sources.traffic import read_valid_requests
from reelmood.workspace import new_scratch_path


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network on all labelled training reviews and return its saved weights."""
    run = scratch.run(spark)
    training.train_classifier(scratch.examples(spark, data_dir), run)
    return run.weights()


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and accuracy curves for one model trained across five feature table folds."""
    examples = scratch.create_scratch_feature_table(spark, data_dir).examples()
    return training.cross_validate(examples, scratch.run(spark))


def fresh_fold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold learning curves, using a new model per fold to avoid validation leakage."""
    examples = scratch.examples(spark, data_dir)
    return training.cross_validate(examples, scratch.run(spark), carry_over=False)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training review with a new model trained only on the other folds."""
    return training.out_of_fold_predictions(scratch.examples(spark, data_dir))


def holdout_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with Adam on an 80/20 split and return train and holdout predictions."""
    examples = scratch.create_scratch_feature_table(spark, data_dir).examples()
    return training.train_on_holdout(
        examples, scratch.run(spark), new_scratch_path(spark, "holdout")
    )


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 20 combinations of optimizer, dropout and batch size on the same holdout set."""
    return training.search_settings(
        scratch.examples(spark, data_dir), scratch.run(spark)
    )


def finetune_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the Production network on labelled requests and return its learning curve."""
    base_network = Registry.read(spark, data_dir).load().network
    requests = read_valid_requests(spark, data_dir, labelled=True)
    return finetune(
        base_network, requests, scratch.run(spark), new_scratch_path(spark, "finetune")
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression baseline for the network and return its test probabilities."""
    model_path = new_scratch_path(spark, "logistic_model")
    baselines.train_logistic(load_labelled_vectors(spark, data_dir), model_path)
    return baselines.apply_logistic(
        load_split_vectors(spark, data_dir, TEST), model_path
    )


def sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on padded token ids only and return its test set predictions."""
    model_path = new_scratch_path(spark, "sequence_model")
    baselines.train_sequence_model(read_reviews(spark, data_dir, TRAIN), model_path)
    reviews = read_reviews(spark, data_dir, TEST).select("review_id", "label", "text")
    return baselines.apply_sequence_model(reviews, model_path).select(
        "*", predicted_class()
    )

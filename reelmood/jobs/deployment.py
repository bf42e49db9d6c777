"""Model deployment: registration, promotion, release and drift-triggered retraining."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.errors import ModelUnavailableError
from reelmood.functions.dates import utc_week
from reelmood.functions.outcomes import is_binary_label
from reelmood.jobs.datasets import load_split_vectors
from reelmood.jobs.features import TABLE_NAME, build_feature_table
from reelmood.jobs.scoring import SMOKE_TEST_INPUT, classify
from reelmood.jobs.training import SGD_SETTINGS, TrainingRun, train_classifier
from reelmood.operators.descent import TrainingSettings
from reelmood.operators.drift import feature_drift, fit_baseline
from reelmood.operators.evaluation import paired_comparison
from reelmood.operators.inference import evaluate_runs, probability, score_by_run
from reelmood.operators.joins import Dimension
from reelmood.sources.registry import (
    PRODUCTION,
    STAGING,
    VERSION_KEY,
    LoadedModel,
    Registry,
    RegistryStore,
)
from reelmood.sources.reviews import TEST
from reelmood.sources.tables import write_table
from reelmood.workspace import materialize, create_small_df

# A challenger's loss must be lower than the champion's by more than this margin.
PROMOTION_MARGIN = 1e-9

# Window of the latest labelled traffic held out from retraining to compare the old and new models.
HOLDOUT_PERIOD = timedelta(days=14)

_COMPARISON_SCHEMA = (
    "request_id bigint, label bigint, new_version bigint, old_probability double, "
    "new_probability double"
)


def register_models(store: RegistryStore) -> DataFrame:
    """Register all valid finished runs and return every version with an ``is_new`` flag."""
    existing_versions = store.read().versions.selectExpr(
        *VERSION_KEY, "true AS existed"
    )
    store.register_finished_runs()
    all_versions = store.read().versions.join(existing_versions, VERSION_KEY, "left")
    return all_versions.selectExpr(*VERSION_KEY, "run_id", "existed IS NULL AS is_new")


def evaluate_versions(examples: DataFrame, registry: Registry) -> DataFrame:
    """Compute loss and accuracy on ``examples`` for every version with a valid network."""
    versions = registry.checked_versions().filter("run_id IS NOT NULL")
    metrics = versions.join(
        evaluate_runs(examples, registry.usable_runs()), "run_id", "left"
    )
    return metrics.selectExpr(
        *VERSION_KEY, "nvl(examples, 0) AS examples", "loss", "accuracy"
    )


def shadow_comparison(requests: DataFrame, registry: Registry) -> DataFrame:
    """Compare Staging and Production predictions on valid requests, by week.

    Each request is scored by both stages of its ``model_name``. Model names without a valid
    version in both stages are excluded.
    """
    valid_versions = (
        registry.stages().join(registry.checked_versions(), VERSION_KEY).dropna()
    )
    predictions = requests.select(
        "model_name", utc_week("requested_at").alias("week_start"), "features", "label"
    )
    for stage, prefix in ((PRODUCTION, "old"), (STAGING, "new")):
        models = valid_versions.filter(F.col("stage") == stage).selectExpr(
            "model_name", f"model_version AS {stage.lower()}_version", "run_id"
        )
        model_dim = Dimension.of(models)
        routed = model_dim.join_to(
            predictions, ["model_name"], spread_by=["features"], how="inner"
        )
        scored = score_by_run(routed, registry.usable_runs()).drop("run_id")
        predictions = scored.withColumnRenamed("probability", f"{prefix}_probability")
    group_columns = [
        "model_name",
        "production_version",
        "staging_version",
        "week_start",
    ]
    return paired_comparison(predictions, group_columns)


def promote_challengers(
    examples: DataFrame, store: RegistryStore, location: str
) -> DataFrame:
    """Promote each Staging model whose loss on ``examples`` is lower than the Production model's.

    A version without a valid network has a null loss: it is never promoted and loses to any valid
    challenger. Decisions are written to ``location`` and returned with the resulting
    ``production_version``.
    """
    examples = materialize(examples.select("features", "label"), "examples")
    registry = store.read()
    active_stages = registry.stages().filter(F.col("stage").isin(STAGING, PRODUCTION))
    candidates = materialize(
        active_stages.join(registry.versions, VERSION_KEY, "left"), "entrants"
    )
    losses = evaluate_runs(
        examples, registry.sound_runs().join(candidates, "run_id", "left_semi")
    )

    def max_for_stage(column: str, stage: str) -> str:
        return f"max({column}) FILTER (WHERE stage = '{stage}')"

    comparisons = (
        candidates.join(losses, "run_id", "left")
        .groupBy("model_name")
        .agg(
            F.expr(f"{max_for_stage('model_version', PRODUCTION)} AS champion_version"),
            F.expr(f"{max_for_stage('model_version', STAGING)} AS challenger_version"),
            F.expr(f"{examples.count()}L AS test_rows"),
            F.expr(f"{max_for_stage('loss', PRODUCTION)} AS champion_loss"),
            F.expr(f"{max_for_stage('loss', STAGING)} AS challenger_loss"),
        )
        .filter("challenger_version IS NOT NULL")
    )
    is_better = f"champion_loss IS NULL OR champion_loss - challenger_loss > {PROMOTION_MARGIN}D"
    flagged = comparisons.selectExpr(
        "*", f"challenger_loss IS NOT NULL AND ({is_better}) AS promoted"
    )
    decisions = write_table(flagged, location)
    promoted = decisions.filter("promoted").select("model_name", "challenger_version")
    store.set_stage(PRODUCTION, dict(promoted.collect()))

    serving = store.read().stages().filter(F.col("stage") == PRODUCTION)
    return decisions.join(
        serving.selectExpr("model_name", "model_version production_version"),
        "model_name",
        "left",
    )


def train_and_release(
    data_dir: str,
    run: TrainingRun,
    location: str,
    table_name: str = TABLE_NAME,
    settings: TrainingSettings = SGD_SETTINGS,
) -> DataFrame:
    """Train a model from raw reviews, promote it to Production and write test-split predictions.

    Each step reads the previous step's persisted output, so a restart with the same run id skips
    completed training and reuses any version already registered for the run.
    """
    store, spark = run.registry, run.registry.spark
    if not run.is_saved():
        feature_table = build_feature_table(
            spark, data_dir, f"{location}/features", table_name
        )
        train_classifier(feature_table.examples(), run, settings)
    version = store.register(run.run_id)
    _load_validated_model(store, run.model_name, version)
    store.set_stage(PRODUCTION, {run.model_name: version})

    model = _load_validated_model(store, run.model_name, PRODUCTION)
    predictions = classify(load_split_vectors(spark, data_dir, TEST), model)
    return write_table(predictions, f"{location}/predictions")


def retrain_on_drift(
    vectors: DataFrame,
    requests: DataFrame,
    run: TrainingRun,
    location: str,
    settings: TrainingSettings = SGD_SETTINGS,
) -> DataFrame:
    """Retrain and stage a model if the latest week of ``requests`` has drifted from ``vectors``.

    ``vectors`` is the stored training split; ``requests`` must be deduplicated and valid. The
    week's drift metrics are always written to ``location``. The new model is trained on the
    labelled rows of both inputs, except for a holdout of the latest requests, which is returned
    with both models' predictions.
    """
    store = run.registry
    requests = materialize(
        requests.select(
            "request_id",
            "features",
            "label",
            utc_week("requested_at").alias("week_start"),
            F.unix_micros("requested_at").alias("micros"),
        ),
        "requests",
    )
    latest_week, latest_labelled_micros = requests.select(
        F.max("week_start"), F.max(F.when(is_binary_label(), F.col("micros")))
    ).first()
    recent = requests.filter(F.col("week_start") == latest_week)
    drift = write_table(
        feature_drift(recent, fit_baseline(vectors), ["week_start"]), location
    )
    if drift.filter("drifted").isEmpty():
        return create_small_df(store.spark, [], _COMPARISON_SCHEMA)

    old_model = store.read().load(run.model_name, PRODUCTION)
    labelled = requests.filter(is_binary_label())
    is_holdout = F.lit(latest_labelled_micros) - F.col(
        "micros"
    ) < HOLDOUT_PERIOD // timedelta(microseconds=1)
    if not run.is_saved():
        train_on_reviews_and_traffic(
            vectors, labelled.filter(~is_holdout), run, settings
        )
    version = store.register(run.run_id)
    new_model = _load_validated_model(store, run.model_name, version)
    store.set_stage(STAGING, {run.model_name: version})
    return labelled.filter(is_holdout).select(
        "request_id",
        "label",
        F.expr(f"{version}L AS new_version"),
        probability(old_model.network).alias("old_probability"),
        probability(new_model.network).alias("new_probability"),
    )


def train_on_reviews_and_traffic(
    vectors: DataFrame,
    requests: DataFrame,
    run: TrainingRun,
    settings: TrainingSettings = SGD_SETTINGS,
) -> None:
    """Train and save a new network on the rows of both inputs that are labelled 0 or 1."""
    reviews = vectors.selectExpr("0 AS source", "review_id AS id", "features", "label")
    traffic = requests.selectExpr(
        "1 AS source", "request_id AS id", "features", "label"
    )
    examples = reviews.union(traffic).filter(is_binary_label())
    train_classifier(examples, run, settings, key=("id", "source"))


def _load_validated_model(
    store: RegistryStore, name: str, selector: str | int
) -> LoadedModel:
    """Load a model from the stored registry and check that its smoke test output is finite."""
    model = store.read().load(name, selector)
    if not np.isfinite(model.network.probabilities(np.array([SMOKE_TEST_INPUT]))).all():
        raise ModelUnavailableError(
            f"version {model.version} of {name!r} gives no answer"
        )
    return model

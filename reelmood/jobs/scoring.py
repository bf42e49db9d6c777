"""Scoring requests and reviews with registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.literals import sql_doubles
from reelmood.functions.outcomes import class_name, is_probability, predicted_class
from reelmood.functions.vectors import is_valid_vector, score_vector
from reelmood.jobs.datasets import scored
from reelmood.operators.inference import probability, score_by_run
from reelmood.operators.joins import Dimension
from reelmood.sources.inputs import read_input
from reelmood.sources.registry import (
    MODEL_NAME,
    PRODUCTION,
    VERSION_KEY,
    LoadedModel,
    Registry,
)
from reelmood.sources.reviews import (
    distinct_reviews,
    read_raw_reviews,
    get_undecodable_rows,
)
from reelmood.sources.tables import write_table
from reelmood.sources.traffic import LOG_COLUMNS, to_prediction_log, read_valid_requests

# Every model must be able to score this input before release. Its proportions need not sum to 1.
SMOKE_TEST_INPUT = (0.1, 0.1, 0.1, 0.7)


def classify(vectors: DataFrame, model: LoadedModel) -> DataFrame:
    """Replace ``features`` with ``model_version``, ``probability`` and ``predicted_class``."""
    predictions = vectors.select(
        "*",
        F.expr(f"{model.version}L AS model_version"),
        probability(model.network).alias("probability"),
    )
    return predictions.select("*", predicted_class()).drop("features")


def classify_scores(scores: DataFrame, model: LoadedModel) -> DataFrame:
    """Apply :func:`classify` to rows that have the four sentiment score columns."""
    return classify(scores.select("*", score_vector()), model)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    location: str,
    registry: Registry,
    name: str = MODEL_NAME,
    selector: str | int = PRODUCTION,
) -> DataFrame:
    """Score every valid request with the model selected by stage or version number.

    Overwrites two tables under ``location``: ``predictions``, and ``quarantine`` for requests with
    invalid features. Monitoring jobs can read ``predictions`` as a prediction log.
    """
    model = registry.load(name, selector)
    invalid = read_input(spark, data_dir, "score_requests").filter(~is_valid_vector())
    quarantined = invalid.dropDuplicates(["request_id"]).withColumn(
        "reason", F.lit("bad_features")
    )
    write_table(quarantined, f"{location}/quarantine")
    valid = read_valid_requests(spark, data_dir).select("request_id", "features")
    return _write_predictions(classify(valid, model), "request_id", name, location)


def score_reviews(
    spark: SparkSession,
    data_dir: str,
    location: str,
    registry: Registry,
    name: str = MODEL_NAME,
    selector: str | int = PRODUCTION,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Classify every decodable review with a single model version.

    Overwrites two tables under ``location``: ``predictions``, and ``quarantine`` for undecodable
    reviews. Monitoring jobs can read ``predictions`` as a prediction log. If provided, ``raw`` is
    used instead of the input reviews table.
    """
    model = registry.load(name, selector)
    raw = read_raw_reviews(spark, data_dir) if raw is None else raw
    write_table(get_undecodable_rows(raw), f"{location}/quarantine")
    classified = classify_scores(
        scored(distinct_reviews(raw), data_dir, "film_id", "split"), model
    )
    verdict = class_name(F.col("predicted_class")).alias("verdict")
    columns = ("review_id", "film_id", "split", "model_version", "probability")
    return _write_predictions(
        classified.select(*columns, verdict), "review_id", name, location
    )


def score_as_requested(requests: DataFrame, registry: Registry) -> DataFrame:
    """Score each request with the model it specifies, reporting any failure in ``outcome``.

    A version number takes precedence over a stage.
    """
    stages = registry.stages().withColumnRenamed("model_version", "staged_version")
    versions = registry.checked_versions().selectExpr(
        "*", "model_version AS resolved_version"
    )
    outcome = (
        F.when(F.col("resolved_version").isNull(), "unknown_model")
        .when(F.col("run_id").isNull(), "broken_model")
        .when(~is_valid_vector(), "bad_features")
        .otherwise("ok")
    )
    stage_dim = Dimension.of(stages, bounded_by=registry.stage_changes)
    routed = stage_dim.join_to(
        requests, ["model_name", "stage"], spread_by=["request_id"]
    )
    routed = routed.withColumn(
        "model_version", F.coalesce("model_version", "staged_version")
    )
    resolved = (
        Dimension.of(versions, bounded_by=registry.versions)
        .join_to(routed, VERSION_KEY, spread_by=["request_id"])
        .withColumn("outcome", outcome)
        .withColumn("run_id", F.expr("IF(outcome = 'ok', run_id, NULL)"))
    )
    return score_by_run(resolved, registry.usable_runs()).select(
        "request_id", "resolved_version", "outcome", "probability", predicted_class()
    )


def score_as_of(
    requests: DataFrame,
    registry: Registry,
    name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score each valid request with the version that was in ``stage`` at request time."""
    predictions = _predict_as_of(
        requests, "request_id", "requested_at", registry, name, stage
    )
    return predictions.select("request_id", "model_version", "probability")


def serve_as_of(
    scores: DataFrame,
    id_column: str,
    time_column: str,
    registry: Registry,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Build a prediction log for scored reviews, using the Production version at each timestamp.

    Calls with no valid version at that time are logged with a null probability.
    """
    calls = scores.select("*", score_vector())
    predictions = _predict_as_of(
        calls, id_column, time_column, registry, name, PRODUCTION
    )
    return to_prediction_log(predictions, id_column, name, F.col(time_column)).select(
        LOG_COLUMNS
    )


def smoke_check(registry: Registry) -> DataFrame:
    """Score the smoke test input for every model name and stage, and report which ``passed``."""
    stage_versions = registry.stages().join(
        registry.checked_versions(), VERSION_KEY, "left"
    )
    test_inputs = stage_versions.selectExpr(
        "*", f"{sql_doubles(SMOKE_TEST_INPUT)} AS features"
    )
    return score_by_run(test_inputs, registry.usable_runs()).select(
        "model_name",
        "stage",
        "model_version",
        "probability",
        is_probability().alias("passed"),
    )


def _predict_as_of(
    calls: DataFrame,
    id_column: str,
    time_column: str,
    registry: Registry,
    name: str,
    stage: str,
) -> DataFrame:
    with_model_name = calls.withColumn("model_name", F.lit(name)).drop("model_version")
    routed = registry.version_as_of(
        with_model_name, stage, time_column, "model_version"
    )
    versions = Dimension.of(registry.checked_versions(), bounded_by=registry.versions)
    return score_by_run(
        versions.join_to(routed, VERSION_KEY, [id_column]), registry.usable_runs()
    )


def _write_predictions(
    predictions: DataFrame, id_column: str, name: str, location: str
) -> DataFrame:
    prediction_log = to_prediction_log(
        predictions, id_column, name, F.current_timestamp()
    )
    return write_table(prediction_log, f"{location}/predictions").select(
        predictions.columns
    )

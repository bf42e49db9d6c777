"""Test the model registry and the jobs that update it."""

import pytest
from pyspark.sql import functions as F

from reelmood.errors import ModelUnavailableError
from reelmood.jobs import deployment, scoring
from reelmood.jobs.datasets import load_split_vectors
from reelmood.jobs.monitoring import update_performance_table
from reelmood.jobs.training import TrainingRun
from reelmood.operators.descent import TrainingSettings
from reelmood.operators.inference import evaluate_runs, score_by_run
from reelmood.operators.network import Network
from reelmood.plans import scratch
from reelmood.sources.registry import (
    MODEL_NAME,
    PRODUCTION,
    STAGING,
    Registry,
    RegistryStore,
)
from reelmood.sources.tables import StoredTable
from reelmood.sources.traffic import read_requests, read_valid_requests
from reelmood.workspace import materialize, create_small_df
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    make_compound_network,
    tuples,
    write_inputs,
)


@pytest.fixture
def store(spark, sample_dir, tmp_path):
    return RegistryStore.seeded(spark, f"{tmp_path}/registry", sample_dir)


def get_max_version(store) -> int:
    versions = store.read().versions.where(F.col("model_name") == MODEL_NAME)
    return versions.selectExpr("max(model_version)").first()[0]


@pytest.mark.parametrize(
    ("name", "selector"),
    [
        ("unknown", PRODUCTION),
        (MODEL_NAME, "production"),
        (MODEL_NAME, 99),
        (MODEL_NAME, 4),
        (MODEL_NAME, 8),
        ("unregistered", STAGING),
    ],
)
def test_load_raises_for_unknown_unassigned_or_invalid_models(
    spark, awkward_dir, name, selector
):
    with pytest.raises(ModelUnavailableError):
        Registry.read(spark, awkward_dir).load(name, selector)


def test_registration_is_idempotent(store):
    first_df = deployment.register_models(store)
    rerun_df = deployment.register_models(store)
    assert first_df.where("is_new").count() > 0
    assert rerun_df.where("is_new").isEmpty()
    assert tuples(rerun_df.drop("is_new")) == tuples(first_df.drop("is_new"))


def test_register_rejects_network_with_nan_weights(store):
    store.save_run(
        "diverged", MODEL_NAME, make_compound_network(float("nan")), TrainingSettings()
    )
    with pytest.raises(ModelUnavailableError):
        store.register("diverged")


def test_promotion_requires_better_valid_challenger_and_is_idempotent(spark, tmp_path):
    store = RegistryStore(spark, f"{tmp_path}/registry")
    slopes = {"better": (1, 2), "worse": (2, 1), "equal": (1, 1), "first": (None, 1)}
    for name, (champion, challenger) in slopes.items():
        for role, slope in (("a", champion), ("b", challenger)):
            network = (
                Network.initial(0) if slope is None else make_compound_network(slope)
            )
            store.save_run(f"{name}-{role}", name, network, TrainingSettings())
    store.register_finished_runs()
    store.set_stage(PRODUCTION, {"better": 1, "worse": 1, "equal": 1})
    store.set_stage(STAGING, dict.fromkeys([*slopes, "missing"], 2))
    history = tuples(store.read().stage_changes)
    examples = create_small_df(
        spark, [([0, 0, 0, 1], 1)], "features array<double>, label bigint"
    )

    def promote():
        decisions = deployment.promote_challengers(
            examples, store, f"{tmp_path}/decisions"
        )
        return tuples(decisions, "model_name", "promoted", "production_version")

    assert promote() == [
        ("better", True, 2),
        ("equal", False, 1),
        ("first", True, 2),
        ("missing", False, None),
        ("worse", False, 1),
    ]
    assert not any(promoted for _, promoted, _ in promote())
    assert tuples(store.read().stage_changes)[:-2] == history


def test_release_interrupted_twice_registers_one_version(
    spark, sample_dir, store, tmp_path, stop_after
):
    expected_version = get_max_version(store) + 1
    table_name = scratch.unique_table_name(spark)
    initial_change_count = store.read().stage_changes.count()

    def release():
        reopened_store = RegistryStore.seeded(spark, store.location, sample_dir)
        return deployment.train_and_release(
            sample_dir, TrainingRun(reopened_store, "r"), str(tmp_path), table_name
        )

    for step in ("register", "set_stage"):
        stop_after(RegistryStore, step)
        with pytest.raises(Stop):
            release()
    predictions = release()
    assert get_max_version(store) == store.read().load().version == expected_version
    assert store.read().stage_changes.count() == initial_change_count + 1

    vectors = load_split_vectors(spark, sample_dir, "test")
    metrics_df = predictions.join(
        vectors.drop("label"), "review_id", "full"
    ).selectExpr(
        f"count_if(model_version <=> {expected_version} AND features IS NOT NULL) / count(*)",
        "avg(INT(predicted_class = label) - INT(INT(features[3] > 0) = label))",
    )
    coverage, accuracy_gain = metrics_df.first()
    assert coverage == 1
    assert accuracy_gain > -0.05


def test_drift_stages_one_new_model_without_changing_production(
    spark, sample_dir, store, tmp_path, stop_after
):
    expected_version = get_max_version(store) + 1
    production_version = store.read().load().version
    vectors = materialize(load_split_vectors(spark, sample_dir), "vectors")
    requests = read_valid_requests(spark, sample_dir)

    def retrain(traffic, run_id):
        return deployment.retrain_on_drift(
            vectors, traffic, TrainingRun(store, run_id), f"{tmp_path}/why"
        )

    no_drift_df = vectors.withColumns(
        {"request_id": F.col("review_id"), "requested_at": F.lit(at())}
    )
    assert retrain(no_drift_df, "calm").isEmpty()
    assert not store.has_run("calm")
    assert tuples(StoredTable(spark, f"{tmp_path}/why").read(), "psi") == [(0.0,)] * 4

    stop_after(RegistryStore, "register")
    with pytest.raises(Stop):
        retrain(requests, "drifted")
    comparison_df = retrain(requests, "drifted")
    assert (
        get_max_version(store)
        == store.read().load(selector=STAGING).version
        == expected_version
    )
    assert store.read().load().version == production_version

    labelled = (
        requests.where("label IN (0, 1)").toArrow().to_pandas().set_index("request_id")
    )
    holdout = labelled[
        (labelled.requested_at.max() - labelled.requested_at).dt.days < 14
    ].sort_index()
    predictions = (
        comparison_df.toArrow().to_pandas().set_index("request_id").sort_index()
    )
    assert predictions.label.equals(holdout.label.astype(int))
    baseline_accuracy = ((holdout.features.str[3] > 0) == holdout.label).mean()
    assert (
        (predictions.new_probability > 0.5) == predictions.label
    ).mean() > baseline_accuracy - 0.07

    is_holdout = F.col("request_id").isin(holdout.index.tolist())
    masked_df = requests.withColumn(
        "label", F.when(is_holdout, 0).otherwise(F.col("label"))
    )
    columns = ("request_id", "new_probability")
    assert tuples(retrain(masked_df, "blinded"), *columns) == tuples(
        comparison_df, *columns
    )


def test_requests_are_scored_or_quarantined_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    registry = Registry.read(spark, awkward_dir)
    for selector in (PRODUCTION, 3):
        scored_df = scoring.score_requests(
            spark, awkward_dir, str(tmp_path), registry, selector=selector
        )
    quarantined_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert set(tuples(scored_df, "model_version")) == {(3,)}
    assert_same_rows(
        scored_df.select("request_id").union(quarantined_df.select("request_id")),
        read_requests(spark, awkward_dir).select("request_id"),
    )


def test_results_match_when_registry_is_too_large_to_broadcast(spark, awkward_dir):
    runs = Registry.read(spark, awkward_dir).usable_runs()
    examples = read_valid_requests(spark, awkward_dir, labelled=True)
    run_id_expr = "array('R1', 'r2', 'deleted', NULL)[request_id % 4] AS run_id"
    requests = examples.selectExpr("request_id", "features", run_id_expr)
    assert_same_rows(
        score_by_run(requests, runs, max_shipped=1), score_by_run(requests, runs)
    )
    assert_same_rows(
        evaluate_runs(examples, runs, max_shipped=2), evaluate_runs(examples, runs)
    )


def test_late_feedback_overwrites_affected_day_in_performance_table(spark, tmp_path):
    predictions = [
        {"prediction_id": n, "probability": 0.9, "predicted_at": at(days=n)}
        for n in (0, 1)
    ]
    labels = [
        {"prediction_id": n, "label": n, "labelled_at": at(days=40)} for n in (0, 1)
    ]
    unlabelled_dir = write_inputs(tmp_path / "early", prediction_log=predictions)
    labelled_dir = write_inputs(
        tmp_path / "late", prediction_log=predictions, label_feedback=labels
    )

    def refresh_daily_accuracy(data_dir, since=None):
        daily_df = update_performance_table(spark, data_dir, f"{tmp_path}/daily", since)
        return [
            accuracy for _, accuracy in tuples(daily_df, "predicted_date", "accuracy")
        ]

    assert refresh_daily_accuracy(unlabelled_dir) == [None, None]
    assert refresh_daily_accuracy(labelled_dir, since=at(days=1).date()) == [None, 1]
    assert refresh_daily_accuracy(labelled_dir) == [0, 1]

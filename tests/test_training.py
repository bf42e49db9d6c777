"""Tests for distributed training: holdout accuracy, determinism, leakage, and exact resumption."""

import json
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmood.errors import InsufficientDataError
from reelmood.functions.outcomes import log_loss
from reelmood.jobs import training
from reelmood.jobs.datasets import load_labelled_vectors
from reelmood.jobs.finetuning import FINETUNE_SETTINGS, finetune
from reelmood.operators.descent import TrainingSettings
from reelmood.operators.network import Network
from reelmood.operators.shards import MAX_SHARD_ROWS, shard_count, sharded
from reelmood.operators.training import Trial, train
from reelmood.plans import scratch
from reelmood.plans import training as queries
from reelmood.plans.deployment import (
    drift_retrain,
    score_by_stage,
    train_register_score,
)
from reelmood.plans.features import holdout_split, kfold_split
from reelmood.sources.files import CommitLog
from reelmood.sources.registry import Registry, RegistryStore
from reelmood.sources.tables import StoredTable
from reelmood.sources.traffic import read_valid_requests
from tests.support import Stop, assert_same_rows, tuples

FAST_SETTINGS = TrainingSettings(epochs=2)


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return scratch.examples(spark, sample_dir)


@pytest.fixture
def new_run(spark, tmp_path):
    run_counter = count()
    return lambda: training.TrainingRun(
        RegistryStore(spark, f"{tmp_path}/registry"), f"run{next(run_counter)}"
    )


@pytest.fixture
def runs(monkeypatch):
    """Capture the scratch runs that queries create during a test."""
    captured_runs, create_run = [], scratch.run
    monkeypatch.setattr(
        scratch,
        "run",
        lambda *args: captured_runs.append(create_run(*args)) or captured_runs[-1],
    )
    return captured_runs


def collect_features_and_labels(vectors_df):
    table = vectors_df.toArrow()
    return np.array(table["features"].to_pylist()), table["label"].to_numpy()


def sign_accuracy(vectors_df) -> float:
    """Return the accuracy of a baseline that predicts 1 for positive compound scores, else 0."""
    features, labels = collect_features_and_labels(vectors_df)
    return np.mean((features[:, 3] > 0) == labels)


def accuracy(predictions_df) -> float:
    return predictions_df.selectExpr("avg(INT(label = predicted_class))").first()[0]


def test_classifier_generalises_and_matches_released_model(spark, sample_dir, runs):
    weights_df = queries.train_classifier(spark, sample_dir)
    network = Network.from_layers(runs[0].registry.run(runs[0].run_id).first().layers)
    test_df = load_labelled_vectors(spark, sample_dir, "test")
    features, labels = collect_features_and_labels(test_df)
    assert (
        np.mean((network.probabilities(features) > 0.5) == labels)
        > sign_accuracy(test_df) - 0.05
    )

    expected = [
        (layer_no, input_no, unit_no, weight)
        for layer_no, layer in enumerate(network.to_layers(), start=1)
        for input_no, weight_row in enumerate(
            [layer["bias"], *layer["weights"]], start=-1
        )
        for unit_no, weight in enumerate(weight_row)
    ]
    assert tuples(weights_df) == expected

    predictions_df = train_register_score(spark, sample_dir)
    scored = test_df.join(predictions_df, ["review_id", "label"]).toArrow()
    vectors = np.array(scored["features"].to_pylist())
    assert len(scored) == len(labels)
    assert scored["probability"].to_numpy() == pytest.approx(
        network.probabilities(vectors)
    )


def test_drift_retrained_model_is_accurate_on_holdout_requests(spark, sample_dir):
    result_df = drift_retrain(spark, sample_dir)
    requests_df = read_valid_requests(spark, sample_dir, labelled=True)
    age_expr = (
        "max(unix_micros(requested_at)) OVER () - unix_micros(requested_at) AS age"
    )
    holdout_df = requests_df.selectExpr("*", age_expr).where(
        f"age < {14 * 24 * 3600 * 10**6}"
    )
    served_df = holdout_df.join(score_by_stage(spark, sample_dir), "request_id")
    columns = ("request_id", "label")
    assert tuples(result_df, *columns, "old_probability") == tuples(
        served_df, *columns, "probability"
    )
    predictions_df = result_df.selectExpr(
        "label", "INT(new_probability > 0.5) AS predicted_class"
    )
    assert accuracy(predictions_df) >= sign_accuracy(holdout_df) - 0.07


def test_training_is_bitwise_reproducible_after_repartitioning(examples, new_run):
    baseline = training.train_classifier(examples, new_run(), FAST_SETTINGS)
    repartitioned = training.train_classifier(
        examples.repartition(5), new_run(), FAST_SETTINGS
    )
    reseeded = training.train_classifier(
        examples, new_run(), replace(FAST_SETTINGS, seed=1)
    )
    assert np.array_equal(baseline.parameters, repartitioned.parameters)
    assert not np.allclose(baseline.parameters, reseeded.parameters)


@pytest.mark.parametrize("optimizer", ["sgd", "adam"])
def test_weights_are_independent_of_shard_count(examples, optimizer):
    def fit_weights(num_shards: int, **overrides):
        settings = replace(
            FAST_SETTINGS,
            **{"optimizer": optimizer, "rows_per_worker": 100} | overrides,
        )
        with sharded(
            examples, "review_id", settings=settings, shards=num_shards
        ) as shards:
            return train(shards, [Trial(settings)])[0].network.parameters

    single_shard_weights = fit_weights(1)
    assert fit_weights(4) == pytest.approx(single_shard_weights, abs=1e-12)
    assert fit_weights(11) == pytest.approx(single_shard_weights, abs=1e-12)
    assert fit_weights(1, epochs_per_sync=2) != pytest.approx(
        single_shard_weights, abs=1e-9
    )
    assert fit_weights(1, rows_per_worker=200) != pytest.approx(
        single_shard_weights, abs=1e-9
    )


def test_distributed_training_learns_nonlinear_boundary(spark):
    points_df = spark.range(40_000).selectExpr(
        "id", "transform(array(1, 2, 3, 4), k -> hash(id, k) / pow(2, 30)) AS features"
    )
    labelled_df = points_df.selectExpr(
        "*", "INT(features[0] * features[1] > 0) AS label"
    )
    with sharded(labelled_df, "id") as shards:
        (fit,) = train(shards, [Trial(TrainingSettings())])
    features, labels = collect_features_and_labels(labelled_df)
    assert {metrics.rows for metrics in fit.history} == {40_000}
    assert np.mean((fit.network.probabilities(features) > 0.5) == labels) > 0.93


def test_tree_aggregation_sums_partial_results(examples):
    with sharded(
        examples, "review_id", settings=TrainingSettings(rows_per_worker=9), shards=11
    ) as shards:
        sums = shards.total(
            lambda shard: np.array([len(shard.labels), 2**shard.number]), fan_in=3
        )
    assert sums.tolist() == [examples.count(), 2**11 - 1]


@pytest.mark.parametrize("rows", [1, 10**4, 10**7, 10**11])
def test_shard_size_is_bounded(rows):
    assert (
        1
        <= rows / shard_count(rows, workers=rows // 1_024 + 1, cores=8)
        <= MAX_SHARD_ROWS
    )


def test_rejects_insufficient_data_and_invalid_labels(examples, new_run):
    with pytest.raises(InsufficientDataError):
        training.train_classifier(examples.where("label = 5"), new_run())
    with pytest.raises(InsufficientDataError):
        training.cross_validate(examples.orderBy("review_id").limit(4), new_run())
    with pytest.raises(Exception, match="every label must be 0 or 1"):
        training.train_classifier(
            examples.withColumn("label", F.col("label") + 1), new_run()
        )


@pytest.mark.parametrize("query", [queries.cross_validate, queries.fresh_fold_curves])
def test_cross_validation_curves(spark, sample_dir, examples, runs, query):
    curves, (run,) = query(spark, sample_dir).orderBy("step").toPandas(), runs
    assert curves.step.tolist() == (30 * (curves.fold - 1) + curves.epoch).tolist()
    assert curves.batch_size.tolist() == np.repeat([10, 15, 20, 25, 30], 30).tolist()
    assert set(curves.train_rows + curves.val_rows) == {examples.count()}
    correct_counts = curves.val_accuracy * curves.val_rows
    assert np.allclose(correct_counts, correct_counts.round())
    assert (
        curves.val_accuracy[curves.epoch == 30].mean() > sign_accuracy(examples) - 0.05
    )
    # A warm-started model begins the second fold with a much lower loss than a new model.
    assert (curves.loss[30] < curves.loss[0] - 0.05) == (
        query is queries.cross_validate
    )
    assert run.registry.register(run.run_id) == 1


def test_validation_loss_matches_out_of_fold_loss_without_warm_start(examples, new_run):
    curves_df = training.cross_validate(
        examples, new_run(), FAST_SETTINGS, [10] * 5, carry_over=False
    )
    predictions_df = training.out_of_fold_predictions(examples, FAST_SETTINGS)
    assert_same_rows(
        curves_df.where(f"epoch = {FAST_SETTINGS.epochs}").select("fold", "val_loss"),
        predictions_df.groupBy("fold").agg(F.avg(log_loss()).alias("val_loss")),
    )


def test_out_of_fold_predictions_are_accurate(spark, sample_dir, examples):
    predictions_df = queries.out_of_fold_predictions(spark, sample_dir)
    assert accuracy(predictions_df) > sign_accuracy(examples) - 0.05
    folds = tuples(kfold_split(spark, sample_dir))
    assert tuples(predictions_df, "review_id", "label", "fold") == folds


def test_out_of_fold_predictions_have_no_label_leakage(examples):
    columns = ("review_id", "fold", "probability")
    before = tuples(training.out_of_fold_predictions(examples, FAST_SETTINGS), *columns)
    review_id, fold, _ = before[0]
    flipped_df = examples.withColumn(
        "label", F.expr(f"IF(review_id = {review_id}, 1 - label, label)")
    )
    after = tuples(
        training.out_of_fold_predictions(flipped_df, FAST_SETTINGS), *columns
    )
    changed_folds = {
        old[1] for old, new in zip(before, after, strict=True) if old != new
    }
    assert changed_folds == {1, 2, 3, 4, 5} - {fold}


def test_holdout_reports_match_predictions(
    spark, sample_dir, examples, new_run, tmp_path
):
    predictions_df = training.train_on_holdout(examples, new_run(), str(tmp_path))
    assert_same_rows(queries.holdout_train_evaluate(spark, sample_dir), predictions_df)
    split_rows = tuples(holdout_split(spark, sample_dir))
    assert tuples(predictions_df, "review_id", "label", "side") == split_rows
    test_df = predictions_df.where("side = 'test'")
    assert (
        accuracy(test_df)
        > sign_accuracy(examples.join(test_df, "review_id", "semi")) - 0.05
    )

    def read_report(name):
        return StoredTable(spark, f"{tmp_path}/{name}").read()

    confusion_df = test_df.groupBy("label", "predicted_class").count()
    assert tuples(read_report("confusion_matrix")) == tuples(confusion_df)
    report = dict(
        tuples(read_report("classification_report"), "report_row", "f1_value")
    )
    curve = dict(tuples(read_report("learning_curve"), "epoch", "val_accuracy"))
    assert list(curve) == list(range(1, 31))
    assert report["accuracy"] == curve[30] == pytest.approx(accuracy(test_df))

    is_holdout = F.col("review_id").isin(
        [review_id for review_id, _, side in split_rows if side == "test"]
    )
    masked_df = examples.withColumn(
        "label", F.when(is_holdout, 0).otherwise(F.col("label"))
    )
    masked_predictions_df = training.train_on_holdout(
        masked_df, new_run(), f"{tmp_path}/again"
    )
    assert tuples(masked_predictions_df.drop("label")) == tuples(
        predictions_df.drop("label")
    )


def test_hyperparameter_search_saves_best_model_and_settings(
    spark, sample_dir, examples, runs
):
    results = (
        queries.hyperparameter_search(spark, sample_dir).orderBy("val_loss").collect()
    )
    assert (
        len({(row.optimizer, row.dropout_pct, row.batch_size) for row in results}) == 20
    )
    assert [row.is_best for row in results] == [True] + [False] * 19
    test_split_df = holdout_split(spark, sample_dir).where("side = 'test'")
    holdout_df = examples.join(test_split_df, "review_id", "semi")
    sizes = {(row.train_rows + row.val_rows, row.val_rows) for row in results}
    assert sizes == {(examples.count(), holdout_df.count())}
    best, (run,) = results[0], runs
    assert best.val_accuracy >= sign_accuracy(holdout_df) - 0.05
    saved_settings = json.loads(run.registry.run(run.run_id).first().settings)
    assert TrainingSettings(**saved_settings) == TrainingSettings(
        best.optimizer, best.dropout_pct / 100, best.batch_size
    )
    assert (saved_settings["rows_per_worker"], saved_settings["epochs_per_sync"]) == (
        1_024,
        1,
    )


def reference_finetuning_losses(layers, features, labels, epochs):
    """Yield the initial and per-epoch losses of full-batch Nesterov gradient descent in NumPy."""
    params = [np.array(layer[key]) for layer in layers for key in ("weights", "bias")]
    velocities = [0.0] * 6
    for _ in range(epochs + 1):
        w1, b1, w2, b2, w3, b3 = params
        h1 = np.maximum(features @ w1 + b1, 0)
        h2 = np.maximum(h1 @ w2 + b2, 0)
        p = 1 / (1 + np.exp(-(h2 @ w3 + b3)))
        yield -np.log(np.abs(1 - labels - p[:, 0].clip(1e-7, 1 - 1e-7))).mean()
        d3 = (p - labels[:, None]) / len(labels)
        d2 = d3 @ w3.T * (h2 > 0)
        d1 = d2 @ w2.T * (h1 > 0)
        gradients = [
            features.T @ d1,
            d1.sum(0),
            h1.T @ d2,
            d2.sum(0),
            h2.T @ d3,
            d3.sum(0),
        ]
        for i, gradient in enumerate(gradients):
            velocities[i] = 0.9 * velocities[i] - 0.001 * gradient
            params[i] = params[i] + 0.9 * velocities[i] - 0.001 * gradient


def test_finetuning_matches_numpy_reference(spark, sample_dir):
    features, labels = collect_features_and_labels(
        read_valid_requests(spark, sample_dir, labelled=True)
    )
    layers = Registry.read(spark, sample_dir).load().network.to_layers()
    losses = reference_finetuning_losses(layers, features, labels, epochs=30)
    assert tuples(
        queries.finetune_production(spark, sample_dir), "epoch", "examples", "loss"
    ) == [
        (epoch, len(labels), pytest.approx(loss, abs=1e-12))
        for epoch, loss in enumerate(losses)
    ]


def test_finetuning_resumes_exactly_after_interruption(
    examples, new_run, tmp_path, stop_after
):
    traffic_df = examples.withColumnRenamed("review_id", "request_id")
    settings = replace(FINETUNE_SETTINGS, epochs=5)

    def run_finetuning(run, df=traffic_df, seed=1):
        return tuples(finetune(Network.initial(seed), df, run, str(tmp_path), settings))

    baseline_run = new_run()
    interrupted_run = new_run()
    expected = run_finetuning(baseline_run)
    stop_after(CommitLog, "append", calls=4)
    with pytest.raises(Stop):
        run_finetuning(interrupted_run, traffic_df.repartition(3))
    # Neither new traffic nor a new Production model affects an in-progress run.
    assert (
        run_finetuning(interrupted_run, traffic_df.where("label = 1"), seed=2)
        == expected
    )
    assert tuples(interrupted_run.weights()) == tuples(baseline_run.weights())
    assert run_finetuning(new_run(), traffic_df.where("label = 5")) == []

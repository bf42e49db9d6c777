"""Training and validating the network on labelled feature vectors.

``examples`` is a stored table of ``review_id``, ``features`` and a ``label`` of 0 or 1, such as
:meth:`reelmood.jobs.features.FeatureTable.examples`. Each model is saved to the registry as a run,
which can then be registered as a model version.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.errors import ReelmoodError
from reelmood.functions.outcomes import predicted_class
from reelmood.operators.descent import TrainingSettings
from reelmood.operators.evaluation import classification_report, confusion_matrix
from reelmood.operators.inference import predict_with_selected_network, probability
from reelmood.operators.network import Network
from reelmood.operators.shards import ShardedExamples, sharded
from reelmood.operators.splits import FOLDS, assign_fold, is_held_out
from reelmood.operators.training import (
    TrainingResult,
    Trial,
    train,
    train_folds_sequentially,
    validate,
)
from reelmood.sources.registry import MODEL_NAME, RegistryStore
from reelmood.sources.tables import write_table
from reelmood.workspace import create_small_df

# Hyperparameter presets, and the batch size for each cross-validation fold.
SGD_SETTINGS = TrainingSettings(optimizer="sgd", dropout=0.3, batch_size=10)
ADAM_SETTINGS = TrainingSettings(optimizer="adam", dropout=0.5, batch_size=25)
BATCH_SIZES = (10, 15, 20, 25, 30)

SEARCH_GRID = tuple(
    TrainingSettings(optimizer, dropout, batch_size)
    for optimizer, dropout, batch_size in product(
        ("sgd", "adam"), (0.3, 0.5), BATCH_SIZES
    )
)

_HOLDOUT_FOLD = 1

_CURVE_SCHEMA = (
    "fold int, batch_size int, epoch int, step int, train_rows bigint, val_rows bigint, "
    "loss double, accuracy double, val_loss double, val_accuracy double"
)
_SEARCH_SCHEMA = (
    "optimizer string, dropout_pct int, batch_size int, train_rows bigint, val_rows bigint, "
    "val_loss double, val_accuracy double, is_best boolean"
)


@dataclass(frozen=True)
class TrainingRun:
    """The registry run a training job saves its model to. Reuse an id only to resume that run."""

    registry: RegistryStore
    run_id: str
    model_name: str = MODEL_NAME

    def is_saved(self) -> bool:
        """Return whether a model has already been saved for this run."""
        return self.registry.has_run(self.run_id)

    def save(self, network: Network, settings: TrainingSettings) -> None:
        """Save the model and verify that its parameters round-trip exactly."""
        self.registry.save_run(self.run_id, self.model_name, network, settings)
        loaded = Network.from_layers(
            self.registry.run(self.run_id).select("layers").first().layers
        )
        if not np.array_equal(loaded.parameters, network.parameters):
            raise ReelmoodError(
                f"run {self.run_id!r} does not hold the network just trained"
            )

    def weights(self) -> DataFrame:
        """Return one row per saved parameter. Layers are 1-indexed; biases have ``input_no`` -1."""
        return (
            self.registry.run(self.run_id)
            .selectExpr("posexplode(layers) AS (position, layer)")
            .selectExpr(
                "*", "posexplode(array(layer.bias) || layer.weights) AS (line, units)"
            )
            .selectExpr(
                "position + 1 AS layer_no",
                "line - 1 AS input_no",
                "posexplode(units) AS (unit_no, weight)",
            )
        )


def train_classifier(
    examples: DataFrame,
    run: TrainingRun,
    settings: TrainingSettings = SGD_SETTINGS,
    key: Sequence[str] = ("review_id",),
) -> Network:
    """Fit one network on all examples and save it."""
    with sharded(examples, *key, settings=settings) as shards:
        (fit,) = train(shards, [Trial(settings)])
    run.save(fit.network, settings)
    return fit.network


def cross_validate(
    examples: DataFrame,
    run: TrainingRun,
    settings: TrainingSettings = SGD_SETTINGS,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    carry_over: bool = True,
) -> DataFrame:
    """Cross-validate with one fold per batch size, save the last model and return learning curves.

    With ``carry_over``, each fold warm-starts from the previous model. The saved model is then
    trained on all rows, but data leakage makes validation metrics optimistic after the first fold.
    """
    with_folds = examples.withColumn(
        "fold", assign_fold(examples, "review_id", len(batch_sizes))
    )
    with sharded(with_folds, "review_id", settings=settings) as shards:
        fits = train_folds_sequentially(shards, settings, batch_sizes, carry_over)
        curves = _compute_learning_curves(shards, fits)
    run.save(fits[-1].network, fits[-1].trial.settings)
    return curves


def out_of_fold_predictions(
    examples: DataFrame,
    settings: TrainingSettings = SGD_SETTINGS,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Score each example with a model trained from scratch on the other folds only."""
    with_folds = examples.withColumn(
        "fold", assign_fold(examples, "review_id", num_folds)
    )
    with sharded(with_folds, "review_id", settings=settings) as shards:
        fits = train(
            shards, [Trial(settings, held_out=fold) for fold in range(1, num_folds + 1)]
        )
    networks = {fit.trial.held_out: fit.network for fit in fits}
    scored = with_folds.withColumn(
        "probability", predict_with_selected_network(networks, "fold")
    )
    return scored.select("review_id", "label", "fold", "probability", predicted_class())


def train_on_holdout(
    examples: DataFrame,
    run: TrainingRun,
    location: str,
    settings: TrainingSettings = ADAM_SETTINGS,
) -> DataFrame:
    """Train with an 80/20 train/test split, save the model and score both sets.

    Writes ``predictions``, ``learning_curve``, and the test set's ``classification_report`` and
    ``confusion_matrix`` under ``location``.
    """
    with_folds = _with_holdout(examples)
    with sharded(with_folds, "review_id", settings=settings) as shards:
        (fit,) = train(shards, [Trial(settings, held_out=_HOLDOUT_FOLD)])
        curve = _compute_learning_curves(shards, [fit]).drop("fold", "step")
    run.save(fit.network, settings)
    write_table(curve, f"{location}/learning_curve")

    split_column = F.expr(f"IF(fold = {_HOLDOUT_FOLD}, 'test', 'train') AS side")
    scored = with_folds.withColumn("probability", probability(fit.network))
    predictions = write_table(
        scored.select(
            "review_id", "label", split_column, "probability", predicted_class()
        ),
        f"{location}/predictions",
    )
    test_predictions = predictions.filter("side = 'test'")
    write_table(
        classification_report(test_predictions), f"{location}/classification_report"
    )
    write_table(confusion_matrix(test_predictions), f"{location}/confusion_matrix")
    return predictions


def search_settings(
    examples: DataFrame,
    run: TrainingRun,
    grid: Sequence[TrainingSettings] = SEARCH_GRID,
) -> DataFrame:
    """Run a grid search with a shared holdout set and save the model with the lowest loss on it."""
    with sharded(_with_holdout(examples), "review_id", settings=grid[0]) as shards:
        fits = train(
            shards, [Trial(settings, held_out=_HOLDOUT_FOLD) for settings in grid]
        )
        val_results = validate(shards, [(fit.network, _HOLDOUT_FOLD) for fit in fits])
    best_fit = fits[
        int(np.nanargmin([val_metrics.loss for val_metrics in val_results]))
    ]
    run.save(best_fit.network, best_fit.trial.settings)
    results = [
        (
            settings.optimizer,
            round(100 * settings.dropout),
            settings.batch_size,
            fit.history[-1].rows,
            *val_metrics,
            fit is best_fit,
        )
        for settings, fit, val_metrics in zip(grid, fits, val_results, strict=True)
    ]
    return create_small_df(examples.sparkSession, results, _SEARCH_SCHEMA)


def _with_holdout(examples: DataFrame) -> DataFrame:
    return examples.withColumn("fold", is_held_out(examples, "review_id").cast("int"))


def _compute_learning_curves(
    shards: ShardedExamples, fits: Sequence[TrainingResult]
) -> DataFrame:
    """Return one row of metrics per fit and epoch, validating all snapshots in a single pass."""
    snapshots = [
        (network, fit.trial.held_out) for fit in fits for network in fit.networks
    ]
    val_results = iter(validate(shards, snapshots))
    rows = []
    for fit in fits:
        for epoch, train_metrics in enumerate(fit.history, start=1):
            val_metrics = next(val_results)
            row_key = (
                fit.trial.held_out,
                fit.trial.settings.batch_size,
                epoch,
                len(rows) + 1,
            )
            metrics = (
                train_metrics.loss,
                train_metrics.accuracy,
                val_metrics.loss,
                val_metrics.accuracy,
            )
            rows.append((*row_key, train_metrics.rows, val_metrics.rows, *metrics))
    return create_small_df(shards.rows.sparkSession, rows, _CURVE_SCHEMA)

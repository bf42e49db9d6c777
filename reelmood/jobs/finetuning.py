"""Fine-tuning a deployed network on labelled traffic."""

import numpy as np
from pyspark.sql import DataFrame

from reelmood.jobs.training import TrainingRun
from reelmood.operators.descent import Learner, TrainingSettings
from reelmood.operators.network import Network
from reelmood.operators.shards import sharded
from reelmood.operators.training import full_gradient
from reelmood.sources.files import CommitLog
from reelmood.sources.tables import StoredTable
from reelmood.workspace import create_small_df

FINETUNE_SETTINGS = TrainingSettings(optimizer="sgd", dropout=0.0, batch_size=None)

_CURVE_SCHEMA = "epoch int, examples bigint, loss double, accuracy double"


def finetune(
    base_network: Network,
    traffic: DataFrame,
    run: TrainingRun,
    location: str,
    settings: TrainingSettings = FINETUNE_SETTINGS,
) -> DataFrame:
    """Fine-tune with full-batch gradient descent, save the run and return the learning curve.

    ``traffic`` has one row per ``request_id``, with ``features`` and a ``label`` of 0 or 1. Epoch 0
    of the curve evaluates the base network. The examples are snapshotted once, and weights and
    momentum are checkpointed after every epoch, so an interrupted run resumes exactly even if new
    traffic has arrived.
    """
    spark = traffic.sparkSession
    examples = StoredTable(spark, f"{location}/{run.run_id}/examples")
    if not examples.exists():
        examples.replace(traffic.select("request_id", "features", "label"))
    checkpoint_log = CommitLog(spark, f"{location}/{run.run_id}/progress")
    checkpoint = checkpoint_log.latest() or {
        "curve": [],
        "state": Learner.starting_from(base_network).state,
    }
    curve = checkpoint["curve"]
    learner = Learner(np.array(checkpoint["state"]))

    with sharded(examples.read(), "request_id") as shards:
        if not shards.count:
            return create_small_df(spark, [], _CURVE_SCHEMA)
        # A single pass computes both this epoch's metrics and the gradient for the next step.
        for epoch in range(len(curve), settings.epochs + 1):
            metrics, gradient = full_gradient(shards, learner.network)
            curve.append((epoch, *metrics))
            if epoch < settings.epochs:
                learner.step(gradient, settings)
            checkpoint_log.append({"curve": curve, "state": learner.state.tolist()})
    run.save(learner.network, settings)
    return create_small_df(spark, curve, _CURVE_SCHEMA)

"""Test continuous retraining across batch sizes, restarts, degradation and persistent drift."""

import os
import random

import pyarrow.parquet as pq
import pytest

from reelmood.jobs.datasets import load_split_vectors
from reelmood.operators.descent import TrainingSettings
from reelmood.plans import scratch
from reelmood.plans.streams import LIFECYCLE_CYCLES, continuous_retrain_deploy
from reelmood.sources.registry import MODEL_NAME, PRODUCTION, RegistryStore
from reelmood.sources.traffic import read_valid_requests
from reelmood.streaming.lifecycle import ModelLifecycle, RetrainingPolicy
from reelmood.streaming.runner import read_file_stream
from reelmood.workspace import materialize, create_small_df
from tests.support import make_arrow_table, make_compound_network, make_input_df, tuples
from tests.test_streaming import stop_and_resume

FAST_POLICY = RetrainingPolicy(settings=TrainingSettings(epochs=3))


def traffic(cycle: int, count: int, neutral=0.0, reversed_share=0.0) -> list[dict]:
    """Generate requests labeled by compound score sign, flipping `reversed_share` of the labels."""
    rng = random.Random(cycle)
    return [
        {
            "request_id": 10_000 * cycle + n,
            "features": [0.0, neutral, 0.0, compound := rng.uniform(-1, 1)],
            "label": int((compound > 0) != (n < reversed_share * count)),
        }
        for n in range(count)
    ]


@pytest.fixture
def new_loop(spark, tmp_path):
    training_rows = [row.values() for row in traffic(-1, 300)]
    vectors_df = create_small_df(
        spark, training_rows, "review_id bigint, features array<double>, label bigint"
    )
    store = RegistryStore(spark, f"{tmp_path}/registry")
    store.save_run("first", MODEL_NAME, make_compound_network(40), TrainingSettings())
    store.set_stage(PRODUCTION, {MODEL_NAME: store.register("first")})
    return lambda: ModelLifecycle(
        vectors_df, store, f"{tmp_path}/loop", policy=FAST_POLICY
    )


def run_cycles(spark, lifecycle: ModelLifecycle, batches) -> list:
    for batch_id, rows in enumerate(batches):
        lifecycle.run_cycle(make_input_df(spark, "score_requests", rows), batch_id)
    return lifecycle.read().orderBy("cycle_no").collect()


def assert_retrains_only_on_late_drift(cycles: list) -> None:
    retrained = [cycle for cycle in cycles if cycle.action in ("staged", "promoted")]
    assert any(cycle.drifted for cycle in retrained)
    assert all(cycle.cycle_no > 0.6 * len(cycles) for cycle in retrained)


def test_query_retrains_on_late_drift(spark, sample_dir):
    cycles = continuous_retrain_deploy(spark, sample_dir).collect()
    assert len(cycles) == LIFECYCLE_CYCLES
    assert (
        sum(cycle.requests for cycle in cycles)
        == read_valid_requests(spark, sample_dir).count()
    )
    assert_retrains_only_on_late_drift(cycles)


@pytest.mark.parametrize("batches", [5, 20, 50])
def test_late_drift_triggers_retraining_at_any_batch_size(
    spark, sample_dir, tmp_path, batches
):
    vectors_df = materialize(load_split_vectors(spark, sample_dir), "vectors")
    store = scratch.copy_registry(spark, sample_dir)
    lifecycle = ModelLifecycle(vectors_df, store, str(tmp_path), policy=FAST_POLICY)
    rows = (
        read_valid_requests(spark, sample_dir)
        .orderBy("received_at")
        .toArrow()
        .to_pylist()
    )
    offsets = [len(rows) * n // batches for n in range(batches + 1)]
    micro_batches = (rows[start:end] for start, end in zip(offsets, offsets[1:]))
    assert_retrains_only_on_late_drift(run_cycles(spark, lifecycle, micro_batches))


def test_gradual_degradation_across_cycles_triggers_retraining(spark, new_loop):
    batches = (traffic(n, 1_000, reversed_share=0.1 + 0.03 * n) for n in range(4))
    cycles = run_cycles(spark, new_loop(), batches)
    assert [cycle.degraded for cycle in cycles] == [False, False, False, True]
    assert [cycle.rival_version for cycle in cycles] == [None, None, None, 2]


def test_same_drift_registers_no_new_version_after_promotion(spark, new_loop):
    lifecycle = new_loop()
    cycles = run_cycles(
        spark, lifecycle, (traffic(n, 2_000, 1.0, reversed_share=1) for n in range(3))
    )
    assert [(c.drifted, c.action) for c in cycles] == [
        (True, "promoted"),
        *[(False, "kept")] * 2,
    ]
    assert lifecycle.registry.read().versions.count() == 2


def test_persistent_drift_retrains_only_after_enough_new_traffic(spark, new_loop):
    batches = (
        traffic(n, count, neutral=1.0) for n, count in enumerate([2_000, 300, 300])
    )
    actions = [cycle.action for cycle in run_cycles(spark, new_loop(), batches)]
    assert actions == ["staged", "cooling_down", "staged"]


def test_promotion_and_rollback_survive_restarts(spark, tmp_path, new_loop, stop_after):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # One normal batch, one drifted batch with flipped labels, then two more normal batches.
    for cycle, is_drifted in enumerate([False, True, False, False]):
        rows = traffic(
            cycle,
            2000 if is_drifted else 300,
            float(is_drifted),
            reversed_share=is_drifted,
        )
        pq.write_table(
            make_arrow_table("score_requests", rows + rows[:9]),
            landing_dir / f"{cycle}.parquet",
        )
        os.utime(landing_dir / f"{cycle}.parquet", (cycle, cycle))

    stop_after(RegistryStore, "register")
    stop_after(RegistryStore, "set_stage", calls=2)
    requests_df = read_file_stream(
        spark, str(landing_dir), "score_requests", files_per_batch=1
    )
    job = stop_and_resume(new_loop, requests_df, stops=2)
    columns = (
        "cycle_no",
        "requests",
        "serving_version",
        "drifted",
        "action",
        "production_version",
    )
    assert tuples(job.read(), *columns) == [
        (1, 300, 1, False, "kept", 1),
        (2, 2000, 1, True, "promoted", 2),
        (3, 300, 2, False, "rolled_back", 1),
        (4, 300, 1, False, "kept", 1),
    ]
    assert tuples(
        job.registry.read().stage_changes, "change_id", "stage", "model_version"
    ) == [
        (1, "Production", 1),
        (2, "Staging", 2),
        (3, "Production", 2),
        (4, "Staging", 1),
        (5, "Production", 1),
    ]

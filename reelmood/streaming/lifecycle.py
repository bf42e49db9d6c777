"""Streaming job that monitors, retrains, promotes and rolls back a served model.

Each micro-batch of scoring requests is one cycle and updates the Production model's statistics.
Once the monitoring window has enough data, the job makes a decision and starts a new window:

1. A model promoted by the previous decision is eligible for rollback. If the version it replaced
   performs clearly better on the traffic since promotion, that version is restored to Production.
2. Otherwise, retraining is triggered by statistically significant feature drift from the model's
   baseline, or by a significant drop from its historical accuracy. Retraining uses the training
   reviews and all labelled traffic, except a fixed 20% holdout that no model is trained on.
3. The new version moves to Staging, then to Production if it beats the serving model on recent
   holdout data. Recent traffic then becomes its baseline, so the same drift is not flagged again.

Labelled traffic must grow by a fixed fraction between retraining runs. This bounds the total
training cost to a constant multiple of the last run, even while an alert persists.

Each decision is committed first, and stage transitions are then applied from that record.
Replaying a cycle after a failure therefore reuses the decision and is idempotent.
"""

import hashlib
import math
from dataclasses import asdict, dataclass, field, replace
from itertools import zip_longest
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.functions.outcomes import is_binary_label, log_loss, predicted_class
from reelmood.functions.vectors import is_valid_vector
from reelmood.jobs.deployment import PROMOTION_MARGIN, train_on_reviews_and_traffic
from reelmood.jobs.training import SGD_SETTINGS, TrainingRun
from reelmood.operators.descent import TrainingSettings
from reelmood.operators.drift import MIN_ALERT_ROWS, PSI_LIMIT, Baseline, fit_baseline
from reelmood.operators.inference import evaluate_networks, probability
from reelmood.sources.registry import (
    MODEL_NAME,
    PRODUCTION,
    STAGING,
    LoadedModel,
    RegistryStore,
)
from reelmood.sources.tables import StoredTable
from reelmood.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    deduplicate_stream,
    start_stream,
)
from reelmood.workspace import create_small_df

_IS_HOLDOUT = "pmod(xxhash64('held back', request_id), 5) = 0"

# Request features are unbounded. Clip and round to the sentiment score grid to cap histogram size.
_QUANTIZED_FEATURES = (
    "transform(features, value -> round(least(greatest(value, -1), 1), 4))"
)

# Without drift, the population stability index (PSI) for samples of n and m rows is (1/n + 1/m)
# times a chi-square variable with nine degrees of freedom. This is that variable's 99.9th percentile.
_CHI_SQUARE_CRITICAL_VALUE = 27.88

_CYCLE_SCHEMA = (
    "cycle_no bigint, requests bigint, labelled bigint, serving_version bigint, "
    "evidence_requests bigint, loss double, accuracy double, usual_accuracy double, "
    "max_psi double, drifted boolean, degraded boolean, action string, production_version bigint, "
    "rival_version bigint, serving_trial_loss double, rival_trial_loss double"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds and settings for retraining and rollback.

    Attributes:
        min_held_back: Minimum number of labelled holdout requests required for a decision.
        accuracy_drop: Retrain when accuracy falls more than this below its historical level.
        standard_errors: The drop must also exceed this many standard errors.
        rollback_margin: How much lower the previous version's loss must be to trigger a rollback.
        min_growth: Fraction by which labelled traffic must grow between retraining runs.
        settings: Training settings for new models.
    """

    min_held_back: int = 30
    accuracy_drop: float = 0.05
    standard_errors: float = 2.5
    rollback_margin: float = 0.01
    min_growth: float = 0.2
    settings: TrainingSettings = SGD_SETTINGS


class CycleRecord(NamedTuple):
    """The metrics and action recorded for one cycle.

    ``requests`` and ``labelled`` count the cycle's own rows; the other metrics cover all
    ``evidence_requests`` since the last decision. ``action`` is 'gathering' (no decision yet),
    'kept', 'cooling_down', 'rolled_back', 'promoted' or 'staged' (retrained, but no better).
    ``rival_version`` is the challenger: the retrained or restored version. Both trial losses are
    computed on the same requests.
    """

    cycle_no: int
    requests: int
    labelled: int
    serving_version: int
    evidence_requests: int
    loss: float | None
    accuracy: float | None
    usual_accuracy: float | None
    max_psi: float | None
    drifted: bool
    degraded: bool
    action: str
    production_version: int
    rival_version: int | None = None
    serving_trial_loss: float | None = None
    rival_trial_loss: float | None = None


class ServingStats(NamedTuple):
    """Additive statistics for the requests served by one model version."""

    requests: int = 0
    labelled: int = 0
    held_back: int = 0
    hits: int = 0
    loss: float = 0.0
    above_edges: tuple[int, ...] = ()

    def plus(self, other: Self) -> Self:
        """Return the element-wise sum of these statistics and ``other``."""
        counts_above = map(
            sum, zip_longest(self.above_edges, other.above_edges, fillvalue=0)
        )
        return ServingStats(
            *map(sum, zip(self[:-1], other[:-1], strict=True)), tuple(counts_above)
        )

    @property
    def accuracy(self) -> float | None:
        """The fraction of correct predictions, or None if no requests are labelled."""
        return self.hits / self.labelled if self.labelled else None


@dataclass(frozen=True)
class LifecycleState:
    """State carried between cycles and committed with each cycle record.

    Attributes:
        version: The model version that ``recent`` and ``usual`` describe.
        since: The first cycle after the last decision, where the ``recent`` window starts.
        usual: Combined statistics from earlier windows in which this version had not degraded.
        replaced: The previous version, set while this one is eligible for rollback.
        baselines: The drift baseline of each version promoted by this job.
        labelled: Total labelled requests so far. ``learnt`` is this count at the last retraining.
    """

    version: int | None = None
    since: int = 1
    recent: ServingStats = ServingStats()
    usual: ServingStats = ServingStats()
    replaced: int | None = None
    baselines: dict[str, dict] = field(default_factory=dict)
    labelled: int = 0
    learnt: int = 0

    def serving(self, version: int, since: int, replaced: int | None = None) -> Self:
        """Return a copy of the state that tracks ``version``, with serving statistics reset."""
        reset_fields = {
            "recent": ServingStats(),
            "usual": ServingStats(),
            "replaced": replaced,
        }
        return replace(self, version=version, since=since, **reset_fields)


class ModelLifecycle:
    """Manages one model's Production stage as requests arrive.

    ``vectors`` is the stored training split, with ``review_id``, ``features`` and ``label``. It
    provides the drift baseline for any version that this job did not promote.
    """

    def __init__(
        self,
        vectors: DataFrame,
        registry: RegistryStore,
        location: str,
        model_name: str = MODEL_NAME,
        policy: RetrainingPolicy | None = None,
    ):
        self.vectors = vectors
        self.registry = registry
        self.location = location
        self.model_name = model_name
        self.policy = policy or RetrainingPolicy()
        self.baseline = fit_baseline(vectors)
        self.traffic = StoredTable(registry.spark, f"{location}/traffic")
        self.cycles = StoredTable(registry.spark, f"{location}/cycles")

    def start(
        self, requests: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that runs one cycle per micro-batch of valid, deduplicated requests."""
        valid_df = requests.filter(is_valid_vector()).select(
            "request_id", "features", "label"
        )
        deduplicated_df = deduplicate_stream(valid_df, "request_id")
        return start_stream(deduplicated_df, self.run_cycle, self.location, config)

    def read(self) -> DataFrame:
        """Return one row per recorded cycle, with the fields of :class:`CycleRecord`."""
        return self.cycles.read()

    def run_cycle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of valid, deduplicated requests. Batch IDs start at 0."""
        cycle_no = batch_id + 1
        self.traffic.append_batch(
            batch_df.selectExpr("*", f"{cycle_no}L AS cycle_no"), batch_id
        )
        latest = self.cycles.note("latest")
        if latest and latest[0] == cycle_no:
            cycle = CycleRecord(*latest)
        else:
            cycle, state = self._decide(cycle_no)
            cycle_df = create_small_df(self.registry.spark, [cycle], _CYCLE_SCHEMA)
            self.cycles.append(cycle_df, latest=cycle, memory=asdict(state))
        # A rolled-back version must not stay in Staging, where it could be promoted again.
        is_rejected = (
            cycle.action == "rolled_back" and self._staged() == cycle.serving_version
        )
        if is_rejected or cycle.action in ("staged", "promoted"):
            self.registry.set_stage(STAGING, {self.model_name: cycle.rival_version})
        if cycle.production_version != cycle.serving_version:
            self.registry.set_stage(
                PRODUCTION, {self.model_name: cycle.production_version}
            )

    def _decide(self, cycle_no: int) -> tuple[CycleRecord, LifecycleState]:
        champion = self._load(PRODUCTION)
        policy = self.policy
        cycle, state = self._observe(cycle_no, champion)
        if state.recent.held_back < policy.min_held_back:
            return cycle, state

        recent_df = self.traffic.read().filter(f"cycle_no >= {state.since}")
        labelled_df = recent_df.filter(is_binary_label())
        previous_version = state.replaced
        historical = state.usual if cycle.degraded else state.usual.plus(state.recent)
        state = replace(
            state.serving(champion.version, since=cycle_no + 1), usual=historical
        )
        if previous_version is not None:
            result = _evaluate_challenger(
                cycle, labelled_df, champion, self._load(previous_version)
            )
            if (
                result.serving_trial_loss - result.rival_trial_loss
                > policy.rollback_margin
            ):
                return (
                    result._replace(
                        action="rolled_back", production_version=previous_version
                    ),
                    state,
                )
        if not (cycle.drifted or cycle.degraded):
            return cycle._replace(action="kept"), state
        if state.labelled < (1 + policy.min_growth) * state.learnt:
            return cycle._replace(action="cooling_down"), state

        challenger = self._retrain(cycle_no)
        state = replace(state, learnt=state.labelled)
        result = _evaluate_challenger(
            cycle, labelled_df.filter(_IS_HOLDOUT), champion, challenger
        )
        if result.serving_trial_loss - result.rival_trial_loss <= PROMOTION_MARGIN:
            return result._replace(action="staged"), state
        baseline = asdict(
            fit_baseline(recent_df.selectExpr(f"{_QUANTIZED_FEATURES} AS features"))
        )
        state = replace(
            state, baselines=state.baselines | {str(challenger.version): baseline}
        )
        promoted = result._replace(
            action="promoted", production_version=challenger.version
        )
        return promoted, state.serving(
            challenger.version, cycle_no + 1, replaced=champion.version
        )

    def _observe(
        self, cycle_no: int, model: LoadedModel
    ) -> tuple[CycleRecord, LifecycleState]:
        """Add a cycle's requests to the window and compute metrics without making a decision."""
        stored = self.cycles.note("memory") or asdict(LifecycleState())
        state = LifecycleState(
            **stored
            | {name: ServingStats(*stored[name]) for name in ("recent", "usual")}
        )
        if state.version != model.version:
            state = state.serving(model.version, since=cycle_no)
        version_baseline = state.baselines.get(str(model.version))
        baseline = Baseline(**version_baseline) if version_baseline else self.baseline

        batch_stats = _compute_serving_stats(
            self.traffic.read().filter(f"cycle_no = {cycle_no}"), model, baseline
        )
        recent = state.recent.plus(batch_stats)
        psi = baseline.max_psi(recent.requests, recent.above_edges)
        cycle = CycleRecord(
            cycle_no=cycle_no,
            requests=batch_stats.requests,
            labelled=batch_stats.labelled,
            serving_version=model.version,
            evidence_requests=recent.requests,
            loss=recent.loss / recent.labelled if recent.labelled else None,
            accuracy=recent.accuracy,
            usual_accuracy=state.usual.accuracy,
            max_psi=psi,
            drifted=psi is not None and _is_drift(psi, recent.requests, baseline.rows),
            degraded=_has_degraded(recent, state.usual, self.policy),
            action="gathering",
            production_version=model.version,
        )
        return cycle, replace(
            state, recent=recent, labelled=state.labelled + batch_stats.labelled
        )

    def _retrain(self, cycle_no: int) -> LoadedModel:
        job_id = hashlib.sha256(self.cycles.location.encode()).hexdigest()[:12]
        run = TrainingRun(
            self.registry, f"loop-{job_id}-cycle-{cycle_no}", self.model_name
        )
        if not run.is_saved():
            traffic = self.traffic.read().filter(f"NOT ({_IS_HOLDOUT})")
            train_on_reviews_and_traffic(
                self.vectors, traffic, run, self.policy.settings
            )
        return self._load(self.registry.register(run.run_id))

    def _load(self, selector: str | int) -> LoadedModel:
        return self.registry.read().load(self.model_name, selector)

    def _staged(self) -> int | None:
        return self.registry.read().version_in(self.model_name, STAGING)


def _compute_serving_stats(
    requests: DataFrame, model: LoadedModel, baseline: Baseline
) -> ServingStats:
    scored_df = requests.withColumn("probability", probability(model.network))
    stats_df = scored_df.select(
        "*", predicted_class(), F.expr(f"{_QUANTIZED_FEATURES} AS scores")
    ).select(
        F.count("*"),
        F.count_if(is_binary_label()),
        F.count_if(is_binary_label() & F.expr(_IS_HOLDOUT)),
        F.count_if(F.col("label") == F.col("predicted_class")),
        F.coalesce(F.sum(log_loss()), F.lit(0.0)),
        baseline.counts_above("scores"),
    )
    return ServingStats(*stats_df.first())


def _is_drift(psi: float, sample_size: int, baseline_size: int) -> bool:
    critical_psi = _CHI_SQUARE_CRITICAL_VALUE * (1 / sample_size + 1 / baseline_size)
    return sample_size >= MIN_ALERT_ROWS and psi > max(PSI_LIMIT, critical_psi)


def _has_degraded(
    recent: ServingStats, historical: ServingStats, policy: RetrainingPolicy
) -> bool:
    if not (recent.labelled and historical.labelled):
        return False
    pooled = recent.plus(historical).accuracy
    std_error = math.sqrt(
        pooled * (1 - pooled) * (1 / recent.labelled + 1 / historical.labelled)
    )
    accuracy_drop = historical.accuracy - recent.accuracy
    return accuracy_drop > max(policy.accuracy_drop, policy.standard_errors * std_error)


def _evaluate_challenger(
    cycle: CycleRecord,
    examples: DataFrame,
    champion: LoadedModel,
    challenger: LoadedModel,
) -> CycleRecord:
    metrics_df = evaluate_networks(
        examples, {"serving": champion.network, "rival": challenger.network}
    )
    losses = {f"{row.run_id}_trial_loss": row.loss for row in metrics_df.collect()}
    return cycle._replace(rival_version=challenger.version, **losses)

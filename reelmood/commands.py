"""CLI commands for the jobs. Each takes a SparkSession and plain paths a scheduler can pass."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from reelmood.errors import ModelUnavailableError, ReelmoodError
from reelmood.jobs import deployment, monitoring, scoring, training, uploads
from reelmood.jobs.datasets import load_labelled_vectors
from reelmood.jobs.features import (
    TABLE_NAME,
    FeatureTable,
    build_feature_table,
    refresh_feature_table,
    upsert_feature_table,
)
from reelmood.jobs.finetuning import finetune
from reelmood.jobs.history import HISTORY_NAME, FeatureHistory
from reelmood.jobs.ingest import Corpus, import_files, ingest_uploads
from reelmood.jobs.training import TrainingRun
from reelmood.operators.drift import fit_baseline
from reelmood.operators.monitoring import daily_health
from reelmood.plans.catalog import QUERIES
from reelmood.sources.imports import (
    CorpusColumns,
    read_lexicon_lines,
    read_reviews_from_folders,
)
from reelmood.sources.inputs import input_path, read_input
from reelmood.sources.lexicon import read_lexicon
from reelmood.sources.registry import MODEL_NAME, PRODUCTION, RegistryStore
from reelmood.sources.reviews import TEST, TRAIN, read_raw_reviews
from reelmood.sources.tables import write_table
from reelmood.sources.traffic import read_calls, read_valid_requests
from reelmood.streaming import reviews, serving
from reelmood.streaming.lifecycle import ModelLifecycle
from reelmood.streaming.runner import StreamConfig, read_file_stream

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None):
    """Run a predefined query and show or write its result."""
    if name not in QUERIES:
        raise ReelmoodError(f"unknown query {name!r}; choose from {', '.join(QUERIES)}")
    result = QUERIES[name](spark, data)
    return result if output is None else result.write.parquet(output)


@command
def import_corpus(spark: SparkSession, source: str, data: str):
    """Create the reviews input table from text files in split and label directories."""
    read_reviews_from_folders(spark, source).write.parquet(input_path(data, "reviews"))


@command
def import_corpus_files(
    spark: SparkSession,
    source: str,
    file_format: str,
    corpus: str,
    columns: str = ",".join(CorpusColumns()),
):
    """Import reviews from CSV or JSON Lines files into a corpus table."""
    return import_files(
        spark, source, file_format, CorpusColumns(*columns.split(",")), corpus
    )


@command
def import_lexicon(spark: SparkSession, source: str, data: str):
    """Create the lexicon input table from a tab-separated text file."""
    read_lexicon_lines(spark, source).write.parquet(input_path(data, "lexicon_lines"))


@command
def import_registry(spark: SparkSession, data: str, registry: str):
    """Seed a writable model registry from the registry in the input tables."""
    return RegistryStore.seeded(spark, registry, data).read().stages()


@command
def ingest(spark: SparkSession, landing: str, location: str):
    """Ingest JSON Lines uploads into the corpus table, quarantining invalid records."""
    return ingest_uploads(spark, landing, location)


@command
def build_features(
    spark: SparkSession,
    data: str,
    features: str,
    table: str = TABLE_NAME,
    split: str = TRAIN,
    trial_size: int | None = None,
):
    """Build the feature table from one split of the corpus."""
    return build_feature_table(spark, data, features, table, split, trial_size).read()


@command
def corpus_features(
    spark: SparkSession, data: str, corpus: str, features: str, table: str = TABLE_NAME
):
    """Build the feature table from the training split of an ingested or imported corpus table."""
    feature_table = FeatureTable(spark, features, table)
    feature_table.refresh(Corpus(spark, corpus).raw(TRAIN), read_lexicon(spark, data))
    return feature_table.read()


@command
def ingest_features(
    spark: SparkSession, data: str, landing: str, corpus: str, table: str = TABLE_NAME
):
    """Ingest uploads into the corpus and rebuild the feature table stored alongside it."""
    lexicon = read_lexicon(spark, data)
    return uploads.features_from_uploads(spark, landing, corpus, table, lexicon).read()


@command
def refresh_features(
    spark: SparkSession,
    data: str,
    features: str,
    table: str = TABLE_NAME,
    split: str = TRAIN,
):
    """Rebuild the feature table and its vocabulary from the corpus with all edits applied."""
    return refresh_feature_table(spark, data, features, table, split).read()


@command
def upsert_features(spark: SparkSession, data: str, features: str):
    """Upsert review edits into the feature table, preserving its token ids."""
    return upsert_feature_table(spark, data, features).read()


@command
def compact_features(spark: SparkSession, features: str):
    """Compact upserted edits into the feature table's base files to speed up reads."""
    FeatureTable.open(spark, features).compact()


@command
def build_history(
    spark: SparkSession, data: str, location: str, table: str = HISTORY_NAME
):
    """Build the full change history of each training review's scores and label."""
    history = FeatureHistory(spark, location, table)
    edits = read_input(spark, data, "review_edits")
    history.rebuild(read_raw_reviews(spark, data), edits, read_lexicon(spark, data))
    return history.read()


@command
def features_as_of(
    spark: SparkSession, location: str, instant: str, output: str | None = None
):
    """Read a point-in-time snapshot of the training rows from the feature history."""
    timestamp = datetime.fromisoformat(instant)
    snapshot = FeatureHistory(spark, location).as_of(
        timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    )
    return snapshot if output is None else snapshot.write.parquet(output)


@command
def train(
    spark: SparkSession,
    features: str,
    registry: str,
    run_id: str,
    model: str = MODEL_NAME,
):
    """Fit the network on the feature table and save it as a run."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    training.train_classifier(FeatureTable.open(spark, features).examples(), run)


@command
def cross_validate(
    spark: SparkSession,
    features: str,
    registry: str,
    run_id: str,
    model: str = MODEL_NAME,
    fresh_models: bool = False,
):
    """Run 5-fold cross-validation, save the last model as a run and show the learning curves."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    examples = FeatureTable.open(spark, features).examples()
    return training.cross_validate(examples, run, carry_over=not fresh_models)


@command
def holdout(
    spark: SparkSession,
    features: str,
    registry: str,
    run_id: str,
    location: str,
    model: str = MODEL_NAME,
):
    """Train on an 80/20 split; write the learning curve, per-class report and confusion matrix."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    return training.train_on_holdout(
        FeatureTable.open(spark, features).examples(), run, location
    )


@command
def search(
    spark: SparkSession,
    features: str,
    registry: str,
    run_id: str,
    model: str = MODEL_NAME,
):
    """Run a hyperparameter search on one holdout split and save the best model as a run."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    return training.search_settings(FeatureTable.open(spark, features).examples(), run)


@command
def fine_tune(
    spark: SparkSession,
    data: str,
    registry: str,
    run_id: str,
    location: str,
    model: str = MODEL_NAME,
):
    """Fine-tune the Production network on labelled requests and save it as a run."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    labelled_requests = read_valid_requests(spark, data, labelled=True)
    return finetune(
        run.registry.read().load(model).network, labelled_requests, run, location
    )


@command
def register(spark: SparkSession, registry: str):
    """Register each valid, finished run as the next version of its model."""
    return deployment.register_models(RegistryStore(spark, registry))


@command
def set_stage(
    spark: SparkSession,
    registry: str,
    stage: str,
    version: int,
    model: str = MODEL_NAME,
):
    """Manually assign a model version to a stage, for example to roll back."""
    store = RegistryStore(spark, registry)
    store.set_stage(stage, {model: store.read().load(model, version).version})
    return store.read().stages()


@command
def smoke_check(spark: SparkSession, registry: str):
    """Fail unless every model assigned to a stage loads and scores a fixed input."""
    checks = scoring.smoke_check(RegistryStore(spark, registry).read())
    if failed := checks.filter("NOT passed").orderBy("model_name", "stage").first():
        checks.show()
        raise ModelUnavailableError(
            f"{failed.model_name!r} gives no answer in stage {failed.stage!r}"
        )
    return checks


@command
def promote(spark: SparkSession, data: str, registry: str, location: str):
    """Promote each Staging model to Production if it performs better on the test split."""
    examples = load_labelled_vectors(spark, data, TEST)
    return deployment.promote_challengers(
        examples, RegistryStore(spark, registry), location
    )


@command
def release(
    spark: SparkSession,
    data: str,
    registry: str,
    run_id: str,
    location: str,
    model: str = MODEL_NAME,
    table: str = TABLE_NAME,
):
    """Train a model from raw reviews, release it to Production and score the test split."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    return deployment.train_and_release(data, run, location, table)


@command
def score_requests(
    spark: SparkSession,
    data: str,
    registry: str,
    location: str,
    model: str = MODEL_NAME,
    selector: str = PRODUCTION,
):
    """Score all valid requests with one model and write the predictions."""
    snapshot = RegistryStore(spark, registry).read()
    return scoring.score_requests(
        spark, data, location, snapshot, model, _parse_selector(selector)
    )


@command
def score_reviews(
    spark: SparkSession,
    data: str,
    registry: str,
    location: str,
    model: str = MODEL_NAME,
    selector: str = PRODUCTION,
    corpus: str | None = None,
):
    """Classify decodable reviews from the input or a corpus table and write the predictions."""
    snapshot = RegistryStore(spark, registry).read()
    parsed_selector = _parse_selector(selector)
    raw_reviews = Corpus(spark, corpus).raw() if corpus else None
    return scoring.score_reviews(
        spark, data, location, snapshot, model, parsed_selector, raw_reviews
    )


@command
def score_uploads(
    spark: SparkSession,
    data: str,
    landing: str,
    registry: str,
    location: str,
    model: str = MODEL_NAME,
):
    """Ingest uploaded records, log a prediction for each and update daily accuracy and loss."""
    lexicon = read_lexicon(spark, data)
    snapshot = RegistryStore(spark, registry).read()
    return uploads.score_and_monitor_uploads(
        spark, landing, location, lexicon, snapshot, model
    )


@command
def monitor_performance(
    spark: SparkSession,
    data: str,
    location: str,
    since: str | None = None,
    log: str | None = None,
):
    """Update the daily table of each served version's accuracy and loss."""
    start_date = date.fromisoformat(since) if since else None
    return monitoring.update_performance_table(spark, data, location, start_date, log)


@command
def monitor_health(
    spark: SparkSession, data: str, location: str, log: str | None = None
):
    """Update the daily table of each model's calls, failures and latency."""
    return write_table(daily_health(read_calls(spark, data, log)), location)


@command
def monitor_skew(spark: SparkSession, data: str, features: str, location: str):
    """Write the training-serving skew between each call's features and the feature table."""
    calls = read_calls(spark, data)
    served = read_input(spark, data, "served_features")
    skew = monitoring.compare_served_features(
        calls, served, FeatureTable.open(spark, features)
    )
    return write_table(skew, location)


@command
def monitor_drift(spark: SparkSession, data: str, features: str, location: str):
    """Update the weekly table of feature drift between requests and the feature table."""
    return monitoring.update_drift_table(
        FeatureTable.open(spark, features), data, location
    )


@command
def retrain(
    spark: SparkSession,
    data: str,
    features: str,
    registry: str,
    run_id: str,
    location: str,
    model: str = MODEL_NAME,
):
    """If the latest week shows drift, train a new model with recent traffic and stage it."""
    run = TrainingRun(RegistryStore(spark, registry), run_id, model)
    vectors = FeatureTable.open(spark, features).vectors()
    return deployment.retrain_on_drift(
        vectors, read_valid_requests(spark, data), run, location
    )


@command
def stream_uploads(
    spark: SparkSession, landing: str, location: str, interval: str | None = None
):
    """Stream uploaded records into the corpus table."""
    job = reviews.UploadStream(spark, location)
    return job.start(
        read_file_stream(spark, landing, "review_uploads"), StreamConfig(interval)
    )


@command
def stream_edits(
    spark: SparkSession,
    data: str,
    landing: str,
    features: str,
    interval: str | None = None,
):
    """Upsert incoming review edits into the feature table."""
    job = reviews.EditStream(
        FeatureTable.open(spark, features), read_lexicon(spark, data)
    )
    return job.start(
        read_file_stream(spark, landing, "review_edits"), StreamConfig(interval)
    )


@command
def stream_scores(
    spark: SparkSession,
    data: str,
    landing: str,
    registry: str,
    location: str,
    model: str = MODEL_NAME,
    interval: str | None = None,
    by_arrival: bool = False,
):
    """Classify each incoming review once, picking up changes to the Production version."""
    stream_cls = (
        reviews.ArrivalTimeScoreStream if by_arrival else reviews.ReviewScoreStream
    )
    store = RegistryStore(spark, registry)
    job = stream_cls(spark, location, read_lexicon(spark, data), store.read, model)
    return job.start(
        read_file_stream(spark, landing, "reviews"), StreamConfig(interval)
    )


@command
def stream_films(
    spark: SparkSession,
    data: str,
    landing: str,
    location: str,
    interval: str | None = None,
):
    """Maintain running sentiment totals per film."""
    job = reviews.FilmSentimentStream(spark, location, read_lexicon(spark, data))
    return job.start(
        read_file_stream(spark, landing, "reviews"), StreamConfig(interval)
    )


@command
def stream_health(
    spark: SparkSession, landing: str, location: str, interval: str | None = None
):
    """Monitor the prediction log stream for failures, latency and outages."""
    job = serving.ServingHealthStream(spark, location)
    return job.start(
        read_file_stream(spark, landing, "prediction_log"), StreamConfig(interval)
    )


@command
def stream_feedback(
    spark: SparkSession,
    landing: str,
    feedback: str,
    location: str,
    interval: str | None = None,
):
    """Join the prediction log and feedback streams to compute daily agreement rates."""
    log = read_file_stream(spark, landing, "prediction_log")
    labels = read_file_stream(spark, feedback, "label_feedback")
    return serving.FeedbackAccuracyStream(spark, location).start(
        log, labels, StreamConfig(interval)
    )


@command
def stream_drift(
    spark: SparkSession,
    landing: str,
    features: str,
    location: str,
    interval: str | None = None,
):
    """Raise daily drift alerts on incoming requests."""
    baseline = fit_baseline(FeatureTable.open(spark, features).vectors())
    job = serving.FeatureDriftStream(spark, location, baseline)
    return job.start(
        read_file_stream(spark, landing, "score_requests"), StreamConfig(interval)
    )


@command
def stream_lifecycle(
    spark: SparkSession,
    landing: str,
    features: str,
    registry: str,
    location: str,
    model: str = MODEL_NAME,
    interval: str | None = None,
):
    """Monitor, retrain, promote and roll back a model as requests arrive."""
    vectors = FeatureTable.open(spark, features).vectors()
    job = ModelLifecycle(vectors, RegistryStore(spark, registry), location, model)
    return job.start(
        read_file_stream(spark, landing, "score_requests"), StreamConfig(interval)
    )


def _parse_selector(selector: str) -> str | int:
    return int(selector) if selector.isdecimal() else selector

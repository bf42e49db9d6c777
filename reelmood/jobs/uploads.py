"""Jobs that ingest landed uploads into the stored corpus and update its downstream tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.outcomes import is_binary_label, predicted_class
from reelmood.jobs.features import FeatureTable
from reelmood.jobs.ingest import Corpus, validate_lines, read_landing_zone
from reelmood.jobs.scoring import serve_as_of
from reelmood.operators.joins import find_hot_keys, salted_lookup
from reelmood.operators.monitoring import performance_by_day
from reelmood.operators.sentiment import score_sentiment
from reelmood.sources.lexicon import Lexicon
from reelmood.sources.registry import MODEL_NAME, Registry
from reelmood.sources.reviews import TRAIN
from reelmood.sources.tables import StoredTable, write_table
from reelmood.sources.traffic import filter_successful_calls
from reelmood.workspace import cached


def features_from_uploads(
    spark: SparkSession,
    landing_path: str,
    location: str,
    table_name: str,
    lexicon: Lexicon,
) -> FeatureTable:
    """Ingest the landing zone into the corpus at ``location`` and rebuild its feature table.

    Features are computed only from the stored corpus, so they also cover earlier uploads. They are
    written to ``<location>/features`` and published as ``table_name``.
    """
    corpus = Corpus(spark, location)
    table = FeatureTable(spark, f"{location}/features", table_name)
    corpus.load(read_landing_zone(spark, landing_path))
    table.refresh(corpus.raw(TRAIN), lexicon)
    return table


def score_and_monitor_uploads(
    spark: SparkSession,
    landing_path: str,
    location: str,
    lexicon: Lexicon,
    registry: Registry,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Ingest the landing zone, score each valid line, and return daily accuracy and loss.

    Each line is one prediction request. It is scored by the model version that was in Production
    when it landed and evaluated against its review's current label. The ``corpus``,
    ``prediction_log`` and ``performance`` tables are stored under ``location``. Lines already in
    the prediction log are never rescored.
    """
    corpus = Corpus(spark, f"{location}/corpus")
    prediction_log = StoredTable(spark, f"{location}/prediction_log")
    with cached(validate_lines(read_landing_zone(spark, landing_path))) as validated:
        corpus.load_checked(validated)
        requests = validated.filter("reason IS NULL").selectExpr(
            "line_id AS prediction_id", "review_id", "landed_at", "text"
        )
        requests = requests.dropDuplicates(["prediction_id"])
        if prediction_log.exists():
            requests = requests.join(prediction_log.read(), "prediction_id", "anti")
        scores = score_sentiment(requests, lexicon, key="prediction_id")
        prediction_log.append(
            serve_as_of(scores, "prediction_id", "landed_at", registry, model_name)
        )

    labels = (
        corpus.reviews.read().filter(is_binary_label()).select("review_id", "label")
    )
    predictions = filter_successful_calls(prediction_log.read()).select(
        "*", predicted_class()
    )
    hot_keys = find_hot_keys(prediction_log.read(), "review_id")
    labelled = salted_lookup(
        predictions, labels, "review_id", "prediction_id", hot_keys
    )
    return write_table(performance_by_day(labelled), f"{location}/performance")

"""Ingestion of uploads and imports into the validated corpus table used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators.keys import require_consistent_duplicates
from reelmood.sources.imports import CorpusColumns, read_reviews_from_files
from reelmood.sources.inputs import SCHEMAS
from reelmood.sources.tables import REVISION, KeyedTable
from reelmood.sources.uploads import parse_uploads
from reelmood.workspace import cached

_CONTENT_COLUMNS = ("review_id", "split", "text", "label")


class Corpus:
    """The latest valid upload of each review, plus a quarantine table of rejected lines.

    Attributes:
        reviews: One row per ``review_id``, partitioned by split to allow partition pruning.
        quarantine: One row per rejected ``line_id``, with its file, reason and original text.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.reviews = KeyedTable(
            spark, f"{location}/reviews", ["review_id"], ["split"]
        )
        self.quarantine = KeyedTable(spark, f"{location}/quarantine", ["line_id"])

    def load(self, lines: DataFrame) -> None:
        """Validate and upsert uploaded lines. Loading is idempotent and order-independent."""
        with cached(validate_lines(lines)) as validated:
            self.load_checked(validated)

    def load_checked(self, validated: DataFrame) -> None:
        """Like :meth:`load`, but for the output of :func:`validate_lines`."""
        rejected = validated.filter("reason IS NOT NULL")
        self.quarantine.merge(
            rejected.select("file_path", "line_id", "reason", "line_text")
        )
        accepted = validated.filter("reason IS NULL")
        self.reviews.merge(
            accepted.selectExpr(*_CONTENT_COLUMNS, "line_id", f"line_id AS {REVISION}")
        )

    def add(self, reviews: DataFrame) -> None:
        """Insert imported reviews, skipping existing ids. Uploads always take precedence.

        Identical rows are deduplicated. Null ids and conflicting duplicates raise an error.
        """
        require_consistent_duplicates(reviews, "review_id", _CONTENT_COLUMNS[1:])
        min_revision = f"BIGINT('{-(2**63)}') AS {REVISION}"
        self.reviews.merge(
            reviews.selectExpr(
                *_CONTENT_COLUMNS, "BIGINT(NULL) AS line_id", min_revision
            )
        )

    def raw(self, split: str | None = None) -> DataFrame:
        """Return one or all splits in the raw review schema used by feature and scoring jobs."""
        rows = self.reviews.read().selectExpr(
            "review_id",
            "BIGINT(NULL) AS film_id",
            "split",
            "BINARY(text) AS text",
            "label",
        )
        return rows if split is None else rows.filter(rows["split"] == split)


def read_landing_zone(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the uploaded lines under ``landing_path``."""
    return spark.read.schema(SCHEMAS["review_uploads"]).parquet(landing_path)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, keeping the original text only for rejected ones."""
    rejected_text = "IF(reason IS NULL, NULL, line_text) AS line_text"
    return parse_uploads(lines).selectExpr("* EXCEPT (line_text)", rejected_text)


def ingest_uploads(spark: SparkSession, landing_path: str, location: str) -> DataFrame:
    """Load ``landing_path`` into the corpus at ``location`` and return all corpus reviews."""
    corpus = Corpus(spark, location)
    corpus.load(read_landing_zone(spark, landing_path))
    return corpus.reviews.read()


def import_files(
    spark: SparkSession,
    source_path: str,
    file_format: str,
    columns: CorpusColumns,
    location: str,
) -> DataFrame:
    """Import CSV or JSON Lines files into the corpus at ``location`` and return all its reviews."""
    corpus = Corpus(spark, location)
    corpus.add(read_reviews_from_files(spark, source_path, file_format, columns))
    return corpus.reviews.read()

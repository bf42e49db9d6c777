"""The catalog feature table: initial build, full refresh and incremental upserts."""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.errors import KeyViolationError, TableNotFoundError
from reelmood.functions.outcomes import is_binary_label
from reelmood.functions.text import decode_text, is_decodable
from reelmood.functions.vectors import SCORE_COLUMNS, score_vector
from reelmood.operators.keys import first_by_key, require_consistent_duplicates
from reelmood.operators.sentiment import score_sentiment
from reelmood.operators.sequences import Encoder
from reelmood.operators.vocabulary import fit_vocabulary
from reelmood.sources.inputs import read_input
from reelmood.sources.lexicon import Lexicon, read_lexicon
from reelmood.sources.reviews import (
    EDIT_ORDER,
    TRAIN,
    current_state,
    read_raw_reviews,
    decode_valid_rows,
    get_undecodable_rows,
    get_latest_edits,
)
from reelmood.sources.tables import REMOVED, REVISION, KeyedTable, StoredTable
from reelmood.workspace import cached

TABLE_NAME = "sentiment_features"
DESCRIPTION = "Lexicon sentiment scores, label and padded word ids of each review"


class FeatureTable:
    """A feature table with one row per decodable review in a split, published to the catalog.

    Attributes:
        quarantined_edits: Edits passed to :meth:`apply_edits` that could not be decoded.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = TABLE_NAME):
        self.spark = spark
        self.location = location
        self.name = name
        self.quarantined_edits = KeyedTable(
            spark, f"{location}/quarantined_edits", ["edit_id"]
        )
        self._rows = KeyedTable(spark, f"{location}/rows", ["review_id"])
        self._encoders: dict[str, Encoder] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open the existing table at ``location`` using its stored catalog name."""
        name = cls(spark, location)._rows.note("name")
        if name is None:
            raise TableNotFoundError(f"no feature table has been built at {location}")
        return cls(spark, location, name)

    def refresh(
        self,
        raw: DataFrame,
        lexicon: Lexicon,
        split: str = TRAIN,
        edits: DataFrame | None = None,
    ) -> None:
        """Rebuild the table and its vocabulary from raw reviews and optional edits.

        Null keys and conflicting duplicates raise an error before anything is written. The rows,
        vocabulary and quarantine are committed atomically at the end; until then, readers see the
        previous snapshot.
        """
        require_consistent_duplicates(raw, "review_id", ["split", "text", "label"])
        if edits is not None and not edits.filter("review_id IS NULL").isEmpty():
            raise KeyViolationError("an edit has a null review_id")
        with cached(current_state(raw.filter(F.col("split") == split), edits)) as state:
            active = state.filter(_is_active_in_split(split))
            vocabulary_id = uuid.uuid4().hex
            self._quarantine_table(vocabulary_id).replace(
                get_undecodable_rows(active.drop("is_deleted"))
            )
            self._vocabulary_table(vocabulary_id).replace(
                fit_vocabulary(decode_valid_rows(active))
            )
            rows = _build_feature_rows(
                state, split, lexicon, self._encoder(vocabulary_id)
            )
            metadata = {
                "name": self.name,
                "split": split,
                "vocabulary_id": vocabulary_id,
            }
            self._rows.replace(rows, keys_checked=True, **metadata)
        self.publish()

    def apply_edits(self, edits: DataFrame, lexicon: Lexicon) -> None:
        """Merge edits, which may arrive out of order, without changing any word ids.

        An edit that deletes a review, moves it to another split or cannot be decoded removes the
        review's row. All other edits are upserted.
        """
        encoder = self._encoder(self._rows.note("vocabulary_id"))
        split = self._rows.note("split")
        self.quarantined_edits.merge(get_undecodable_rows(edits, "edit_id"))
        self._rows.merge(
            _build_feature_rows(get_latest_edits(edits), split, lexicon, encoder),
            keys=edits,
        )
        self.publish()

    def compact(self) -> None:
        """Compact merged edits into the base files so that reads are a plain scan again."""
        self._rows.compact()
        self.publish()

    def publish(self) -> None:
        """Register the stored rows in the catalog, which may be needed in a new session."""
        self._rows.publish(self.name, DESCRIPTION)

    def drop(self) -> None:
        """Drop the catalog view if it exists, keeping the data files."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")

    def read(self) -> DataFrame:
        """Read the table from the catalog, publishing it first if needed."""
        if not self.spark.catalog.tableExists(self.name):
            self.publish()
        return self.spark.table(self.name)

    @property
    def quarantined_reviews(self) -> StoredTable:
        """The reviews that the last completed refresh could not decode."""
        return self._quarantine_table(self._rows.note("vocabulary_id"))

    def vocabulary(self) -> DataFrame:
        """Return the vocabulary that the stored word ids refer to."""
        return self._vocabulary_table(self._rows.note("vocabulary_id")).read()

    def vectors(self) -> DataFrame:
        """Return ``review_id``, ``features`` and the unvalidated ``label`` for every stored row."""
        return self._rows.read().select(
            "review_id", score_vector(), F.col("labels").alias("label")
        )

    def examples(self) -> DataFrame:
        """Return the :meth:`vectors` that are labelled 0 or 1."""
        return self.vectors().filter(is_binary_label())

    def _quarantine_table(self, vocabulary_id: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.location}/quarantined_reviews/{vocabulary_id}"
        )

    def _vocabulary_table(self, vocabulary_id: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/vocabularies/{vocabulary_id}")

    def _encoder(self, vocabulary_id: str) -> Encoder:
        if vocabulary_id not in self._encoders:
            self._encoders = {
                vocabulary_id: Encoder(self._vocabulary_table(vocabulary_id).read())
            }
        return self._encoders[vocabulary_id]


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    location: str,
    name: str = TABLE_NAME,
    split: str = TRAIN,
    trial_size: int | None = None,
) -> FeatureTable:
    """Build the table from one split of the corpus, or from its first ``trial_size`` reviews."""
    raw = read_raw_reviews(spark, data_dir, split)
    if trial_size is not None:
        raw = first_by_key(raw.filter(is_decodable("text")), "review_id", trial_size)
    table = FeatureTable(spark, location, name)
    table.refresh(raw, read_lexicon(spark, data_dir), split)
    return table


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    location: str,
    name: str = TABLE_NAME,
    split: str = TRAIN,
) -> FeatureTable:
    """Rebuild the table from the corpus and all edits, overwriting any existing table."""
    table = FeatureTable(spark, location, name)
    edits = read_input(spark, data_dir, "review_edits")
    table.refresh(
        read_raw_reviews(spark, data_dir), read_lexicon(spark, data_dir), split, edits
    )
    return table


def upsert_feature_table(
    spark: SparkSession, data_dir: str, location: str
) -> FeatureTable:
    """Merge the latest edit of each review into an existing table."""
    table = FeatureTable.open(spark, location)
    edits = get_latest_edits(read_input(spark, data_dir, "review_edits"))
    table.apply_edits(edits, read_lexicon(spark, data_dir))
    return table


def _is_active_in_split(split: str) -> Column:
    return ~F.col("is_deleted") & F.col("split").eqNullSafe(split)


def _build_feature_rows(
    state: DataFrame, split: str, lexicon: Lexicon, encoder: Encoder
) -> DataFrame:
    """Build one feature row per review in ``state``, in a single pass without a shuffle.

    An excluded review gets a tombstone that records its latest edit, so that an older edit cannot
    reinsert it.
    """
    is_usable = _is_active_in_split(split) & is_decodable("text")
    reviews = state.withColumn(REMOVED, ~is_usable).select(
        "review_id",
        F.when(~F.col(REMOVED), decode_text("text")).alias("text"),
        F.col("label").alias("labels"),
        F.struct(*EDIT_ORDER).alias(REVISION),
        REMOVED,
    )
    rows = score_sentiment(
        encoder.encode_padded(reviews).drop("was_truncated"), lexicon
    )
    return rows.select(
        *SCORE_COLUMNS, "labels", "padded_sequences", "review_id", REVISION, REMOVED
    )

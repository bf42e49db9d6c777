"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

These queries write only to scratch space.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.errors import ReelmoodError
from reelmood.llm import quality_rules, sharding
from reelmood.llm.block_training import train_block_weights
from reelmood.llm.decontamination import find_contamination
from reelmood.llm.extraction import extract_main_text
from reelmood.llm.jaccard import find_similarity_components
from reelmood.llm.language import train_language_model
from reelmood.llm.packing import pack_documents
from reelmood.llm.passages import repeated_passages
from reelmood.llm.quality_classifier import train_quality_model
from reelmood.llm.surrogates import pseudonymise
from reelmood.sources.inputs import input_path, read_input
from reelmood.workspace import materialize, new_scratch_path

SHARDS = 24
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.reelmood.surrogates.secret"
_PUBLIC_TRIAL_KEY = "a public key for trial runs"


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    reader = spark.read.schema("item_id bigint, text string")
    return reader.parquet(input_path(data_dir, "benchmark"))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, falling back to the public trial key.

    With the trial key, anyone can verify a guess at an original value.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_TRIAL_KEY).encode()


def require_private_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key for persisted output, raising instead of falling back to the trial key."""
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        raise ReelmoodError(f"set {SURROGATE_KEY_SETTING} to a private key")
    return get_surrogate_key(spark)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _in_fold(folds: int, fold: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {folds} <=> {fold}")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document and report the counts by type."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, get_surrogate_key(spark))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate benchmark items in documents, allowing edits to up to 20% of an item's words."""
    docs = read_input(spark, data_dir, "documents")
    return find_contamination(docs, read_benchmark(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a classifier trained on pages with article markup."""
    reader = spark.read.schema("page_id bigint, url string, html string")
    pages = reader.parquet(input_path(data_dir, "pages"))
    extracted_df = extract_main_text(pages, train_block_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "kept_blocks"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.85 on four-word shingles."""
    docs = read_input(spark, data_dir, "documents")
    return find_similarity_components(docs, shingle_words=4, threshold=0.85)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size; ``slot`` is the position in the shard."""
    sized_df = sharding.with_sizes(read_input(spark, data_dir, "documents"))
    checksum = F.expr("crc32(coalesce(text, '')) AS text_crc32")
    sized_df = materialize(
        sized_df.select("doc_id", "size", "text_hash", checksum), "sizes"
    )
    slot_map = sharding.SlotMapStore(
        spark, new_scratch_path(spark, "slot_map")
    ).rebalance(sized_df, SHARDS)
    return sharding.number_rows(
        sharding.assign_shards(sized_df, slot_map), "slot"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words that exactly or nearly duplicate part of an earlier document."""
    return repeated_passages(read_input(spark, data_dir, "documents")).drop(
        "text_digest"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics_df = materialize(
        quality_rules.add_quality_metrics(docs).drop("text"), "measures"
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, read_input(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_df = quality_rules.evaluate_rules(metrics_df, cutoffs)
    return result_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_input(spark, data_dir, "documents")
    return pack_documents(docs, vocabulary_path(), END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(folds=3, fold=1)
    model = train_quality_model(
        docs, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(folds=4, fold=2)
    docs = read_input(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = train_language_model(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")

"""CLI commands that run corpus operators on a Parquet directory and write to a new one.

Models and cutoffs are fitted and applied by separate commands, so later batches of a crawl are
evaluated consistently. Commands never write to an existing directory, except for ``shard``, which
adds a new version under its location.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmood import cli
from reelmood.llm import jaccard, passages, quality_rules, queries, sharding, surrogates
from reelmood.llm.block_training import train_block_weights
from reelmood.llm.decontamination import drop_contaminated
from reelmood.llm.extraction import extract_main_text
from reelmood.llm.language import LanguageModel, train_language_model
from reelmood.llm.packing import assemble_sequences, pack_documents
from reelmood.llm.quality_classifier import QualityModel, train_quality_model

OPTION_HELP = {
    "source": "Parquet documents with doc_id and text; their other columns are carried along",
    "pages": "Parquet pages with page_id and html",
    "output": "a new folder for the result, as Parquet",
    "labels": "Parquet rows of doc_id and quality, 1 for good and 0 for bad",
    "model": "the folder of the model",
    "cutoffs": "the folder of the cutoffs",
    "stratum": "the column whose values each get their own cutoffs",
    "max_false_rejection": "the share of a stratum's good documents that may be rejected",
    "confidence": "how sure that limit is, for all strata at once",
    "shingle_words": "the words in a shingle",
    "threshold": "the Jaccard similarity from which two texts are near copies",
    "min_words": "the length of the shortest passage",
    "benchmark": "Parquet rows of item_id and text",
    "error_rate": "the share of words that may have been edited",
    "location": "the folder that keeps the slot map and each version of the shards",
    "shards": "the number of shards",
    "tokenizer": "a vocabulary file of the tokenizers library",
    "end_id": "the id that ends each document and pads the last sequence",
    "sequence_length": "the ids in a sequence",
}


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of each web page as a document."""
    crawl = spark.read.parquet(pages)
    extracted = extract_main_text(crawl, train_block_weights(crawl)).drop(
        "html", "doc_id"
    )
    extracted.withColumnRenamed("page_id", "doc_id").write.parquet(output)


def train_language(spark: SparkSession, source: str, model: str) -> None:
    """Train a language identification model on documents with a lang label."""
    train_language_model(spark.read.parquet(source)).save(spark, model)


def identify_language(
    spark: SparkSession, source: str, model: str, output: str
) -> None:
    """Add lang_pred, lang_score and lang_accepted columns to the documents."""
    renames = {"score": "lang_score", "accepted": "lang_accepted"}
    docs = spark.read.parquet(source).drop(*renames.values())
    LanguageModel.load(spark, model).predict(docs).withColumnsRenamed(
        renames
    ).write.parquet(output)


def train_quality(spark: SparkSession, source: str, labels: str, model: str) -> None:
    """Train a binary document quality classifier."""
    train_quality_model(spark.read.parquet(source), spark.read.parquet(labels)).save(
        spark, model
    )


def score_quality(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Add quality_score and quality_pred columns to the documents."""
    renames = {"score": "quality_score", "predicted": "quality_pred"}
    docs = spark.read.parquet(source).drop(*renames.values())
    QualityModel.load(spark, model).score(docs).withColumnsRenamed(
        renames
    ).write.parquet(output)


def calibrate_rules(
    spark: SparkSession,
    source: str,
    labels: str,
    cutoffs: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate quality rule cutoffs on labelled documents."""
    labels_df = spark.read.parquet(labels)
    metrics_df = quality_rules.add_quality_metrics(
        quality_rules.labelled(spark.read.parquet(source), labels_df)
    )
    cutoffs_df = quality_rules.calibrate_cutoffs(
        metrics_df, labels_df, stratum, max_false_rejection, confidence
    )
    cutoffs_df.write.parquet(cutoffs)
    return cutoffs_df


def apply_rules(
    spark: SparkSession, source: str, cutoffs: str, output: str, stratum: str = "lang"
) -> None:
    """Keep the documents that pass the quality rules."""
    docs = spark.read.parquet(source)
    cutoffs_df = spark.read.parquet(cutoffs)
    quality_rules.drop_rejected(docs, cutoffs_df, stratum).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    docs = spark.read.parquet(source)
    jaccard.drop_near_duplicates(docs, shingle_words, threshold).write.parquet(output)


def remove_passages(
    spark: SparkSession,
    source: str,
    output: str,
    min_words: int = 50,
    error_rate: float = 0.2,
) -> None:
    """Remove passages that also appear in a document with a smaller ID."""
    docs = spark.read.parquet(source)
    duplicates = passages.repeated_passages(
        docs, passages.PassageSettings(min_words, error_rate)
    )
    passages.remove_passages(docs, duplicates).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    error_rate: float = 0.2,
) -> None:
    """Drop documents that contain a benchmark item."""
    docs = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    drop_contaminated(docs, items, error_rate).write.parquet(output)


def pseudonymise(spark: SparkSession, source: str, output: str) -> None:
    """Replace PII with surrogate values using the session's secret key."""
    key = queries.require_private_surrogate_key(spark)
    surrogates.pseudonymise(spark.read.parquet(source), key).write.parquet(output)


def shard(spark: SparkSession, source: str, location: str, shards: int) -> None:
    """Write shards balanced by byte size. Reruns move only the slots needed to rebalance."""
    docs = spark.read.parquet(source)
    store = sharding.SlotMapStore(spark, f"{location}/_slot_map")
    slot_map = store.rebalance(sharding.with_sizes(docs), shards)
    sharding.write_shards(docs, slot_map, location)
    print(
        f"version {slot_map.version}: {slot_map.moved_bytes} bytes moved",
        file=sys.stderr,
    )


def pack(
    spark: SparkSession,
    source: str,
    tokenizer: str,
    end_id: int,
    output: str,
    sequence_length: int = 2048,
) -> None:
    """Pack documents into training sequences, placing lexically similar documents together."""
    segments = pack_documents(
        spark.read.parquet(source), tokenizer, end_id, sequence_length
    )
    assemble_sequences(segments, end_id, sequence_length).write.parquet(output)


COMMANDS = (
    extract_text,
    train_language,
    identify_language,
    train_quality,
    score_quality,
    calibrate_rules,
    apply_rules,
    deduplicate,
    remove_passages,
    decontaminate,
    pseudonymise,
    shard,
    pack,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the corpus commands and return the exit status."""
    parser = cli.build_parser(
        "reelmood.llm", "Corpus preparation on Spark.", COMMANDS, OPTION_HELP
    )
    return cli.run_command(parser, argv)

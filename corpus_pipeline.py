"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm import quality_rules, queries
from reelmood.llm.decontamination import drop_contaminated
from reelmood.llm.frames import unique_column_name
from reelmood.llm.jaccard import drop_near_duplicates
from reelmood.llm.packing import assemble_sequences, pack_documents
from reelmood.llm.surrogates import replace_personal_data
from reelmood.sources.inputs import read_input
from reelmood.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, calibrated per language on ``labels``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    labels = read_input(spark, sf_dir, "labels")
    labelled_docs = quality_rules.labelled(
        docs.select("doc_id", "lang", "text"), labels
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        quality_rules.add_quality_metrics(labelled_docs), labels
    )
    return quality_rules.drop_rejected(docs, cutoffs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Rows with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_benchmark(spark, sf_dir))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and adjust ``n_chars`` by the change in length. No rows are dropped."""
    original_length_col = unique_column_name(docs, "length_before")
    df = docs.withColumn(original_length_col, F.length("text"))
    df = replace_personal_data(df, queries.get_surrogate_key(spark))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks, with ids, packed into 2,048-token sequences."""
    return pack_documents(docs, queries.vocabulary_path(), queries.END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write the training sequences, padded with the end-of-document id."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("reelmood corpus pipeline").getOrCreate()
    queries.require_private_surrogate_key(spark)
    sequences = assemble_sequences(
        run(spark, options.data), pad_id=queries.END_OF_DOCUMENT
    )
    sequences.write.parquet(options.output)


if __name__ == "__main__":
    main()

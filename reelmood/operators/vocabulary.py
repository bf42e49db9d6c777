"""Word counting and vocabulary fitting.

Every function here expects one row per integer ``key``, with the text in a string column ``text``.
Counts use map-side partial aggregation, so even the most frequent word shuffles one row per task.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.literals import sql_string
from reelmood.functions.text import words

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
UNKNOWN_WORD = "<OOV>"

# Total number of token ids, including the two reserved ids.
VOCABULARY_SIZE = 10_000

# Misra-Gries summary size. Over N words, counts are underestimated by less than N / this value.
SUMMARY_COUNTERS = 100_000

# A HyperLogLog sketch with 2 ** 14 buckets estimates distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14

# Packs a word's key and position into one sortable number. Unlike a struct, that supports hash
# aggregation.
_MAX_POSITIONS_PER_TEXT = 2**31


def count_words(texts_df: DataFrame, key: str = "review_id") -> DataFrame:
    """Return each word's ``occurrences``, document frequency (``text_count``) and first occurrence.

    ``first_key`` is the lowest key whose text contains the word, and ``first_word_no`` is the
    word's first 1-based position in that text.
    """
    # Append each text's distinct words to its words to compute both counts in one pass.
    exploded_df = _tokenize_texts(texts_df, key).selectExpr(
        "start",
        "size(words) AS length",
        "posexplode(concat(words, array_distinct(words))) AS (position, word)",
    )
    counts_df = exploded_df.groupBy("word").agg(
        F.expr("count_if(position < length) AS occurrences"),
        F.expr("count_if(position >= length) AS text_count"),
        F.expr("min(start + position) AS place"),
    )
    position_expr = f"pmod(place, {_MAX_POSITIONS_PER_TEXT})"
    return counts_df.selectExpr(
        "* EXCEPT (place)",
        f"(place - {position_expr}) DIV {_MAX_POSITIONS_PER_TEXT} AS first_key",
        f"CAST({position_expr} AS INT) + 1 AS first_word_no",
    )


def fit_vocabulary(
    texts_df: DataFrame, key: str = "review_id", size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``word``, ``token_id`` and ``occurrences`` for the top words in untruncated texts.

    Ids start at 2 and stay below ``size``, in descending count order with ties broken by first
    occurrence. An extra row maps out-of-vocabulary words to id 1. Id 0 is padding and has no row.
    """
    if size <= FIRST_WORD_ID:
        raise ValueError(f"a vocabulary needs more than {FIRST_WORD_ID} ids")
    counts_df = (
        _tokenize_texts(texts_df, key)
        .selectExpr("start", "posexplode_outer(words) AS (position, word)")
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.expr("count(*) AS occurrences"), F.expr("min(start + position) AS place")
        )
    )
    oov_df = texts_df.sparkSession.sql(f"SELECT '{UNKNOWN_WORD}', {UNKNOWN_ID}, NULL")
    vocabulary_df = _assign_token_ids(counts_df, "occurrences", "place", size)
    return vocabulary_df.select("word", "token_id", "occurrences").union(oov_df)


def estimate_vocabulary(
    texts_df: DataFrame, size: int = VOCABULARY_SIZE, counters: int = SUMMARY_COUNTERS
) -> DataFrame:
    """Return ``token_id``, ``word`` and ``estimated_count`` for the most frequent words.

    Each task keeps a Misra-Gries summary of at most ``counters`` words, so the long tail of rare
    words is neither held in memory nor shuffled. Over N words, a count is underestimated by at most
    N / ``counters``. Spark's ``approx_top_k`` would return too few words when the tail of the
    frequency distribution is flat.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema({"word": pa.string(), "seen": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                batch["words"].flatten().value_counts().flatten(), summary.schema
            )
            grouped = pa.concat_tables([summary, batch_counts]).group_by(
                "word", use_threads=False
            )
            summary = grouped.aggregate([("seen", "sum")]).rename_columns(
                {"seen_sum": "seen"}
            )
            if len(summary) > counters:
                ranked = summary.sort_by([("seen", "descending")])
                decremented_counts = pc.subtract(
                    ranked["seen"], ranked["seen"][counters]
                )
                summary = pa.table(
                    [ranked["word"], decremented_counts], summary.schema
                )[:counters]
        yield from summary.to_batches()

    tokenized_df = texts_df.select(words("text").alias("words"))
    summaries_df = tokenized_df.mapInArrow(
        summarize_partition, "word string, seen bigint"
    )
    counts_df = summaries_df.groupBy("word").agg(
        F.expr("greatest(sum(seen), 1) AS estimated_count")
    )
    vocabulary_df = _assign_token_ids(counts_df, "estimated_count", "word", size)
    return vocabulary_df.select("token_id", "word", "estimated_count")


def estimate_distinct_words(
    texts_df: DataFrame, group_col: str, total_label: str = "all"
) -> DataFrame:
    """Return the exact ``word_count`` and approximate ``distinct_words`` per group and overall.

    The overall row is flagged ``is_total`` and merges the per-group sketches to avoid a second pass.
    """
    sketches_df = (
        texts_df.select(group_col, F.explode(words("text")).alias("word"))
        .groupBy(group_col)
        .agg(
            F.expr("count(*) AS word_count"),
            F.expr(f"hll_sketch_agg(CAST(word AS BINARY), {_SKETCH_BITS}) AS sketch"),
        )
    )
    total_literal = sql_string(total_label)
    rollup_expr = f"stack(2, {group_col}, false, {total_literal}, true) AS ({group_col}, is_total)"
    zero_total_df = texts_df.sparkSession.sql(f"SELECT {total_literal}, true, 0, NULL")
    return (
        sketches_df.selectExpr(rollup_expr, "word_count", "sketch")
        .union(zero_total_df)
        .groupBy(group_col, "is_total")
        .agg(
            F.expr("sum(word_count) AS word_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_words"),
        )
    )


def _tokenize_texts(texts_df: DataFrame, key: str) -> DataFrame:
    start_offset = F.expr(
        f"CAST({key} AS DECIMAL(19, 0)) * {_MAX_POSITIONS_PER_TEXT}BD AS start"
    )
    return texts_df.select(start_offset, words("text").alias("words"))


def _assign_token_ids(
    counts_df: DataFrame, count_col: str, tie_break_col: str, size: int
) -> DataFrame:
    """Assign ids to the most frequent words, applying the limit first to keep the window small."""
    top_words_df = counts_df.orderBy(F.desc(count_col), tie_break_col).limit(
        size - FIRST_WORD_ID
    )
    rank_expr = f"row_number() OVER (ORDER BY {count_col} DESC, {tie_break_col})"
    return top_words_df.selectExpr(
        "*", f"{rank_expr} + {FIRST_WORD_ID - 1} AS token_id"
    )

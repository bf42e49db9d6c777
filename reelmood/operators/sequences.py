"""Encode texts as token id sequences, truncated or padded to a fixed length."""

import json
import zlib
from collections.abc import Mapping
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.text import words
from reelmood.operators.joins import Dimension
from reelmood.operators.vocabulary import (
    PADDING_ID,
    UNKNOWN_ID,
    VOCABULARY_SIZE,
    fit_vocabulary,
)
from reelmood.workspace import materialize

SEQUENCE_LENGTH = 120

# Maximum size of a vocabulary embedded in the query plan. It is serialized as JSON, and the JSON
# parser also limits key length.
MAX_EMBEDDED_BYTES = 2**21
_MAX_KEY_BYTES = 50_000

PaddingSide = Literal["pre", "post"]


class Encoder:
    """Encodes texts as token ids using a fitted vocabulary. Out-of-vocabulary words get id 1.

    A small vocabulary is embedded as a literal, so encoding is a projection with no join or
    aggregation. A larger one is joined to the exploded words. Checking its size takes an extra
    scan, so the vocabulary should be materialized.
    """

    def __init__(
        self, vocabulary_df: DataFrame, max_embedded_bytes: int = MAX_EMBEDDED_BYTES
    ):
        self.vocabulary = vocabulary_df.select("word", "token_id")
        total_bytes, max_word_bytes = self.vocabulary.selectExpr(
            "coalesce(sum(octet_length(word) + 16), 0)",
            "coalesce(max(octet_length(word)), 0)",
        ).first()
        self._ids = None
        if total_bytes <= max_embedded_bytes and max_word_bytes < _MAX_KEY_BYTES:
            self._ids = dict(
                zip(*self.vocabulary.toArrow().to_pydict().values(), strict=True)
            )

    @classmethod
    def fit(
        cls, texts_df: DataFrame, key: str = "review_id", size: int = VOCABULARY_SIZE
    ) -> Self:
        """Return an encoder with a vocabulary fitted on ``texts_df`` and saved to scratch space."""
        return cls(materialize(fit_vocabulary(texts_df, key, size), "vocabulary"))

    def encode(self, texts_df: DataFrame, key: str = "review_id") -> DataFrame:
        """Add ``token_ids``: one id for each word of ``text``, in order."""
        return self._look_up(_with_words(texts_df), key)

    def encode_padded(
        self,
        texts_df: DataFrame,
        key: str = "review_id",
        length: int = SEQUENCE_LENGTH,
        truncating: PaddingSide = "post",
        padding: PaddingSide = "post",
    ) -> DataFrame:
        """Add ``padded_sequences``: the token ids of ``text``, truncated or padded to ``length``.

        ``truncating`` and ``padding`` select which end is truncated or zero-padded. The
        ``was_truncated`` column flags texts with more than ``length`` words.
        """
        if not {truncating, padding} <= {"pre", "post"}:
            raise ValueError("truncating and padding must each be 'pre' or 'post'")
        slice_start = (
            "1" if truncating == "post" else f"greatest(size(words) - {length}, 0) + 1"
        )
        truncated_df = _with_words(texts_df).selectExpr(
            "* EXCEPT (words)",
            f"slice(words, {slice_start}, {length}) AS words",
            f"size(words) > {length} AS was_truncated",
        )
        padding_expr = f"array_repeat({PADDING_ID}, {length} - size(token_ids))"
        concat_args = (
            f"token_ids, {padding_expr}"
            if padding == "post"
            else f"{padding_expr}, token_ids"
        )
        return self._look_up(truncated_df, key).selectExpr(
            "* EXCEPT (token_ids, was_truncated)",
            f"concat({concat_args}) AS padded_sequences",
            "was_truncated",
        )

    def _look_up(self, df: DataFrame, key: str) -> DataFrame:
        if self._ids is not None:
            return df.withColumn(
                "token_ids", _lookup_embedded_ids("words", self._ids)
            ).drop("words")
        sorted_tokens = f"sort_array(collect_list(struct(position, nvl(token_id, {UNKNOWN_ID}) AS id)))"
        exploded_df = df.selectExpr(key, "posexplode(words) AS (position, word)")
        vocabulary_lookup = Dimension(self.vocabulary, is_small=False)
        joined_df = vocabulary_lookup.join_to(
            exploded_df, ["word"], spread_by=[key, "position"]
        )
        encoded_df = joined_df.groupBy(key).agg(
            F.expr(f"{sorted_tokens}.id AS token_ids")
        )
        return df.join(encoded_df, key, "left").selectExpr(
            "* EXCEPT (words, token_ids)", "coalesce(token_ids, array()) AS token_ids"
        )


def sequence_coverage(
    encoded_df: DataFrame, group_col: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Compute out-of-vocabulary, truncation and padding statistics of ``token_ids`` per group."""
    lengths_df = encoded_df.selectExpr(
        group_col,
        "size(token_ids) AS ids",
        f"size(array_remove(token_ids, {UNKNOWN_ID})) AS known",
    )
    return lengths_df.groupBy(group_col).agg(
        F.expr("count(*) AS review_count"),
        F.expr("sum(ids) AS word_count"),
        F.expr("sum(ids - known) AS unknown_words"),
        F.expr("try_divide(sum(ids - known), sum(ids)) AS unknown_rate"),
        F.expr(f"count_if(ids > {length}) AS truncated_reviews"),
        F.expr(f"sum(greatest(ids - {length}, 0)) AS lost_words"),
        F.expr(f"sum(greatest({length} - ids, 0)) AS padding_zeros"),
    )


def _with_words(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("words", words(F.expr("coalesce(text, '')")))


def _lookup_embedded_ids(words_col: str, word_to_id: Mapping[str, int]) -> Column:
    """Look up token ids in small hash-bucketed maps, since a Spark map lookup is a linear scan."""
    buckets: list[dict[str, int]] = [{} for _ in range(len(word_to_id) // 8 + 1)]
    for word in sorted(word_to_id, key=word_to_id.get):
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = word_to_id[word]
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), "array<map<string, int>>", {"mode": "FAILFAST"}
    )
    return F.transform(
        words_col,
        lambda word: F.nvl(
            hash_table[F.crc32(word) % len(buckets)][word], F.lit(UNKNOWN_ID)
        ),
    )

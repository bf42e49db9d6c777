"""DuckDB SQL for the exact tokenization, vocabulary and sequence queries."""

from reelmood.plans.corpus_sql import READABLE_REVIEWS

_WORDS_EXPR = r"regexp_extract_all(lower(text), '[^\t\n -&(-/:-@\[-`{-~]+')"

REVIEW_WORDS = (
    f"SELECT *, review_id AS id, {_WORDS_EXPR} AS words FROM ({READABLE_REVIEWS})"
)
_TRAINING_WORDS = f"{REVIEW_WORDS} WHERE split = 'train'"
_DOCUMENT_WORDS = f"""
SELECT doc_id AS id, toxic, coalesce({_WORDS_EXPR}, []) AS words
FROM documents JOIN labels USING (doc_id)
"""


def _explode_words(texts_sql: str) -> str:
    return f"SELECT id, unnest(words) word, generate_subscripts(words, 1) place FROM ({texts_sql})"


def _count_words(texts_sql: str) -> str:
    return f"""
    SELECT word, count(*) AS occurrences, count(DISTINCT id) AS review_count,
           min(id) AS first_review_id, first(place ORDER BY id, place)::INTEGER AS first_word_no
    FROM ({_explode_words(texts_sql)})
    GROUP BY word
    """


def _build_vocabulary(texts_sql: str) -> str:
    return f"""
    SELECT word,
           1 + row_number() OVER (ORDER BY occurrences DESC, first_review_id, first_word_no)::INT
               AS token_id,
           occurrences
    FROM ({_count_words(texts_sql)})
    QUALIFY token_id < 10000
    UNION ALL SELECT '<OOV>', 1, NULL
    """


def encode_texts(texts_sql: str, vocabulary_sql: str) -> str:
    """Build SQL adding ``token_ids`` and ``padded_sequences`` to rows with ``id`` and ``words``."""
    return f"""
    SELECT * EXCLUDE (ids), coalesce(ids, []) AS token_ids,
           list_resize(token_ids, 120, 0) AS padded_sequences
    FROM ({texts_sql})
    LEFT JOIN (SELECT id, list(coalesce(token_id, 1) ORDER BY place) AS ids
               FROM ({_explode_words(texts_sql)}) LEFT JOIN ({vocabulary_sql}) USING (word)
               GROUP BY id) USING (id)
    """


TOKENIZE_REVIEWS = (
    f"SELECT review_id, words, len(words)::INTEGER AS word_count FROM ({REVIEW_WORDS})"
)

WORD_COUNTS = _count_words(_TRAINING_WORDS)

VOCABULARY = _build_vocabulary(_TRAINING_WORDS)

ENCODED_REVIEWS = encode_texts(REVIEW_WORDS, VOCABULARY)

ENCODE_SEQUENCES = f"SELECT review_id, token_ids FROM ({ENCODED_REVIEWS})"

PADDED_SEQUENCES = f"""
SELECT review_id, padded_sequences, len(token_ids) > 120 AS was_truncated FROM ({ENCODED_REVIEWS})
"""

SEQUENCE_COVERAGE = f"""
SELECT split, count(*) AS review_count, sum(len(token_ids))::BIGINT AS word_count,
       sum(len(list_filter(token_ids, lambda t: t = 1)))::BIGINT AS unknown_words,
       unknown_words / nullif(word_count, 0) AS unknown_rate,
       count(*) FILTER (len(token_ids) > 120) AS truncated_reviews,
       sum(len(token_ids[121:]))::BIGINT AS lost_words,
       sum(len(list_filter(padded_sequences, lambda t: t = 0)))::BIGINT AS padding_zeros
FROM ({ENCODED_REVIEWS})
GROUP BY split
"""

DOCUMENT_SEQUENCES = f"""
SELECT id AS doc_id, toxic::BIGINT AS label, padded_sequences
FROM ({encode_texts(_DOCUMENT_WORDS, _build_vocabulary(_DOCUMENT_WORDS))})
"""

VOCABULARY_DRIFT = f"""
WITH shares AS (
    SELECT month_start, word, count(*) AS uses,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS p,
           month_start = min(month_start) OVER (PARTITION BY word) AS is_new
    FROM (SELECT date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start,
                 unnest(words) AS word
          FROM ({REVIEW_WORDS}) WHERE posted_at IS NOT NULL)
    GROUP BY month_start, word
), earliest AS (
    SELECT unnest((SELECT list(DISTINCT month_start) FROM shares)) AS month_start, word, p AS q
    FROM shares WHERE shares.month_start = (SELECT min(month_start) FROM shares)
)
SELECT month_start, sum(uses)::BIGINT AS word_count, count(uses) AS distinct_words,
       count(*) FILTER (is_new) AS new_words,
       sum(coalesce(p * log2(2 * p / (p + coalesce(q, 0))), 0)
           + coalesce(q * log2(2 * q / (q + coalesce(p, 0))), 0)) / 2 AS divergence
FROM shares FULL JOIN earliest USING (month_start, word)
GROUP BY month_start
"""

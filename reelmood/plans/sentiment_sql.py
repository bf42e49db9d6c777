"""DuckDB SQL for the sentiment queries. Valences use decimals to avoid rounding errors."""

from reelmood.plans.corpus_sql import READABLE_REVIEWS, SCAN_REVIEWS

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"
_PUNCTUATION_PATTERN = (
    r"""(?:[-.!?,;:''"]|!!|!!!|\?\?|\?\?\?|\?!\?|!\?!|\?!\?!|!\?!\?)"""
)
_WORD_PATTERN = "([^[:punct:]]{2,})"

_NEAR_AMPLIFIER = "WHEN b2 = 'never' AND b1 IN ('so', 'this') THEN 1.5"
_FAR_AMPLIFIER = (
    "WHEN (b3 = 'never' AND b2 IN ('so', 'this')) OR b1 IN ('so', 'this') THEN 1.25"
)


def _is_upper(token: str) -> str:
    return f"({token} = upper({token}) AND {token} <> lower({token}))"


def _caps_emphasis(token: str) -> str:
    return f"CASE WHEN mixed_caps AND {_is_upper(token)} THEN if(v > 0, 0.733, -0.733) ELSE 0 END"


def _context_step(source: str, prev_token: str, scale: str, amplifier: str) -> str:
    return f"""
    SELECT hit.* REPLACE (
        CASE WHEN {prev_token} IS NULL OR lower({prev_token}) IN (SELECT word FROM lexicon) THEN v
             ELSE (v + coalesce((if(v < 0, -step, step) + {_caps_emphasis(prev_token)}) * {scale}, 0))
                  * CASE {amplifier}
                         WHEN lower({prev_token}) IN (SELECT term FROM negators)
                              OR contains(lower({prev_token}), 'n''t') THEN -0.74
                         ELSE 1 END
        END::DECIMAL(28, 14) AS v)
    FROM {source} hit LEFT JOIN boosters ON term = lower({prev_token})
    """


SCAN_LEXICON = rf"""
SELECT fields[1] AS word, arg_max(fields[2], line_no)::DOUBLE AS valence
FROM (SELECT line_no,
             string_split(regexp_replace(line_text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), chr(9))
                 AS fields
      FROM lexicon_lines)
WHERE regexp_full_match(fields[2], '[-+]?[0-9]+(\.[0-9]+)?')
GROUP BY 1
"""

SENTIMENT_TOKENS = rf"""
SELECT review_id, tokens,
       len(list_filter(tokens, lambda t: {_is_upper("t")})) BETWEEN 1 AND len(tokens) - 1
           AS mixed_caps
FROM (SELECT review_id,
             list_transform(
                 list_filter(regexp_split_to_array(text, '{_WHITESPACE_PATTERN}'), lambda p: length(p) > 1),
                 lambda p: regexp_replace(p, '^(?:{_PUNCTUATION_PATTERN}{_WORD_PATTERN}|{_WORD_PATTERN}{_PUNCTUATION_PATTERN})$', '\1\2')
             ) AS tokens
      FROM ({READABLE_REVIEWS}))
"""

_CONTEXT_VALENCE_CTES = f"""
WITH lexicon AS ({SCAN_LEXICON}),
boosters AS (SELECT term, weight::DECIMAL(9, 6) step FROM rule_terms WHERE term_kind = 'booster'),
negators AS (SELECT term FROM rule_terms WHERE term_kind = 'negator'),
placed AS (
    SELECT *, lag(token, 1) OVER run AS b1, lag(token, 2) OVER run AS b2,
           lag(token, 3) OVER run AS b3, lead(token, 1) OVER run AS f1,
           lead(token, 2) OVER run AS f2
    FROM (SELECT review_id, mixed_caps, unnest(tokens) AS token,
                 generate_subscripts(tokens, 1)::INTEGER AS token_no
          FROM ({SENTIMENT_TOKENS}))
    WINDOW run AS (PARTITION BY review_id ORDER BY token_no)
), hits AS (
    SELECT placed.*, valence::DECIMAL(12, 8)::DECIMAL(28, 14) AS v
    FROM placed JOIN lexicon ON word = lower(token)
    WHERE word NOT IN (SELECT term FROM boosters)
      AND NOT (word = 'kind' AND coalesce(lower(f1), '') = 'of')
), stressed AS (SELECT * REPLACE (v + {_caps_emphasis("token")} AS v) FROM hits),
one_back AS ({_context_step("stressed", "b1", "1", "")}),
two_back AS ({_context_step("one_back", "b2", "0.95", _NEAR_AMPLIFIER)}),
three_back AS ({_context_step("two_back", "b3", "0.9", _FAR_AMPLIFIER)})
"""

CONTEXT_VALENCE = f"""
{_CONTEXT_VALENCE_CTES} SELECT review_id, token_no, token, v::DOUBLE AS valence FROM three_back
"""

EXACT_TOKEN_VALENCE = f"""
{_CONTEXT_VALENCE_CTES},
spans AS (
    SELECT review_id, token_no, unnest(range(7)) AS priority,
           unnest([token || ' ' || f1 || ' ' || f2, token || ' ' || f1, b1 || ' ' || token,
                   b2 || ' ' || b1 || ' ' || token, b2 || ' ' || b1,
                   b3 || ' ' || b2 || ' ' || b1, b3 || ' ' || b2]) AS term
    FROM hits
), idioms AS (
    SELECT review_id, token_no, arg_min(weight, priority)::DECIMAL(9, 6) AS idiom
    FROM spans JOIN rule_terms USING (term) WHERE term_kind = 'idiom' GROUP BY ALL
), phrased AS (
    SELECT review_id, token_no,
           CASE WHEN b3 IS NULL OR lower(b3) IN (SELECT word FROM lexicon) THEN v
                ELSE coalesce(idiom, v)
                     - if(b3 || ' ' || b2 IN (SELECT term FROM boosters)
                          OR b2 || ' ' || b1 IN (SELECT term FROM boosters), 0.293, 0) END
           * if(lower(b1) = 'least' AND 'least' NOT IN (SELECT word FROM lexicon)
                AND (b2 IS NULL OR lower(b2) NOT IN ('at', 'very')), -0.74, 1) AS v
    FROM three_back LEFT JOIN idioms USING (review_id, token_no)
), repeated AS (
    SELECT review_id, token_no, token,
           first(coalesce(v, 0)) OVER (PARTITION BY review_id, token ORDER BY token_no) AS v,
           min(token_no) FILTER (lower(token) = 'but') OVER (PARTITION BY review_id) AS but_no
    FROM placed LEFT JOIN phrased USING (review_id, token_no)
)
SELECT review_id, token_no, token,
       (v * CASE WHEN token_no < but_no THEN 0.5 WHEN token_no > but_no THEN 1.5 ELSE 1 END)
           ::DECIMAL(28, 14) AS v
FROM repeated
"""

TOKEN_VALENCE = (
    f"SELECT * EXCLUDE (v), v::DOUBLE AS valence FROM ({EXACT_TOKEN_VALENCE})"
)

SENTIMENT_SCORES = f"""
WITH marks AS (
    SELECT review_id, len(regexp_extract_all(text, '!')) AS bangs,
           len(regexp_extract_all(text, '[?]')) AS queries
    FROM ({READABLE_REVIEWS})
), sums AS (
    SELECT review_id,
           0.292 * least(bangs, 4)
               + if(queries > 3, 0.96, if(queries > 1, 0.18 * queries, 0)) AS e,
           coalesce(sum(v), 0) AS s,
           coalesce(sum(v + 1) FILTER (v > 0), 0) AS p,
           coalesce(sum(1 - v) FILTER (v < 0), 0) AS n,
           count(*) FILTER (v = 0) AS z
    FROM marks LEFT JOIN ({EXACT_TOKEN_VALENCE}) USING (review_id)
    GROUP BY 1, 2
), masses AS (
    SELECT review_id, (s + sign(s) * e)::DOUBLE AS moved,
           ((n + if(n > p, e, 0)) * 100_000_000_000_000)::HUGEINT AS neg,
           z::HUGEINT * 100_000_000_000_000 AS neu,
           ((p + if(p > n, e, 0)) * 100_000_000_000_000)::HUGEINT AS pos,
           nullif(neg + neu + pos, 0) AS whole
    FROM sums
)
SELECT review_id,
       coalesce((10_000 * neg // whole + 5) // 10 / 1000, 0) AS sentiment_neg,
       coalesce((10_000 * neu // whole + 5) // 10 / 1000, 0) AS sentiment_neu,
       coalesce((10_000 * pos // whole + 5) // 10 / 1000, 0) AS sentiment_pos,
       round(moved / sqrt(moved * moved + 15), 4) + 0 AS sentiment_compound
FROM masses
"""

SCORED_REVIEWS = f"""
SELECT * EXCLUDE (text), [sentiment_neg, sentiment_neu, sentiment_pos, sentiment_compound] features
FROM ({READABLE_REVIEWS}) JOIN ({SENTIMENT_SCORES}) USING (review_id)
"""


def score_texts(source: str, key_expr: str, text_expr: str) -> str:
    """Build SQL to score texts stored as bytes, with ``key_expr`` aliased as ``review_id``."""
    null_columns = "NULL AS film_id, NULL AS split, NULL AS label, NULL AS posted_at"
    texts_sql = f"SELECT {key_expr} AS review_id, {text_expr} AS text, {null_columns} FROM {source}"
    return f"WITH reviews AS ({texts_sql}) {SCORED_REVIEWS}"


LABELLED_WORD_USAGE = f"""
SELECT lower(token) AS word, count(*) AS occurrences,
       count(DISTINCT review_id) FILTER (label = 1) AS positive_reviews,
       count(DISTINCT review_id) FILTER (label = 0) AS negative_reviews
FROM (SELECT review_id, unnest(tokens) AS token FROM ({SENTIMENT_TOKENS}))
JOIN ({SCAN_REVIEWS}) USING (review_id)
WHERE label IN (0, 1)
GROUP BY 1
"""

LEXICON_WORD_REPORT = f"""
SELECT word, valence, coalesce(occurrences, 0) AS occurrences,
       coalesce(positive_reviews, 0) AS positive_reviews,
       coalesce(negative_reviews, 0) AS negative_reviews,
       CASE WHEN valence <> 0 AND positive_reviews <> negative_reviews
            THEN (valence > 0) = (positive_reviews > negative_reviews) END AS agrees
FROM ({SCAN_LEXICON}) LEFT JOIN ({LABELLED_WORD_USAGE}) USING (word)
"""

LEXICON_GAPS = f"""
WITH train AS ({SCAN_REVIEWS}), lifted AS (
    SELECT *, ((positive_reviews + 1) * (SELECT count(*) + 2 FROM train WHERE label = 0))
              / ((negative_reviews + 1) * (SELECT count(*) + 2 FROM train WHERE label = 1)) AS lift
    FROM ({LABELLED_WORD_USAGE}) ANTI JOIN ({SCAN_LEXICON}) USING (word)
    WHERE positive_reviews + negative_reviews >= 5
)
SELECT if(lift > 1, 'positive', 'negative') AS leaning,
       row_number() OVER (
           PARTITION BY lift > 1
           ORDER BY if(lift > 1, -lift, lift), positive_reviews + negative_reviews DESC, word
       )::INTEGER AS word_rank,
       word, positive_reviews, negative_reviews, lift
FROM lifted
WHERE lift <> 1
QUALIFY word_rank <= 100
"""

"""Rule-based lexicon sentiment scoring, following Hutto and Gilbert (ICWSM 2014).

Texts are exploded into tokens and joined with the lexicon. Each token row includes its neighbours,
so the rules in :mod:`reelmood.functions.valence` need no window and run on lexicon words only. All
aggregations group by the text's key, so input already partitioned by that key, such as deduplicated
reviews, is scored without a shuffle.

Every function here expects one row per ``key``, with the text in a string column ``text``.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions import valence as rules
from reelmood.functions.text import UPPER_CASE_PATTERN, sentiment_tokens
from reelmood.functions.valence import (
    CONTRAST_WEIGHT,
    IS_KIND_OF,
    TOKEN_COLUMN_BY_OFFSET,
    FIXED_POINT_SCALE,
)
from reelmood.sources.lexicon import Lexicon

# The compound score is net / sqrt(net ** 2 + COMPOUND_SMOOTHING).
COMPOUND_SMOOTHING = 15

Context = Literal["first", "position"]

# Within a text, tokens with the same value in this column get the same valence.
_CONTEXT_KEY_COLUMNS = {"first": "token", "position": "token_no"}


def context_valences(
    texts_df: DataFrame, lexicon: Lexicon, key: str = "review_id"
) -> DataFrame:
    """Return one row per lexicon match, with valence adjusted for capitals, boosters and negation.

    Output columns are the key, ``token_no`` (1-based), ``token`` and ``valence``.
    """
    tokens_df = _explode_tokens(texts_df, lexicon, key)
    matched_df = _with_modifiers(
        tokens_df.filter(f"listed IS NOT NULL AND NOT {IS_KIND_OF}"), lexicon, key
    )
    return matched_df.selectExpr(
        key, "token_no", "token", f"{rules.sql_contextual_valence()} AS valence"
    )


def token_valences(
    texts_df: DataFrame,
    lexicon: Lexicon,
    key: str = "review_id",
    context: Context = "first",
) -> DataFrame:
    """Return one row per token with its final valence, as a breakdown of the text's scores.

    A repeated token takes the valence of its first occurrence, unless ``context`` is 'position'.
    If the text contains 'but', tokens after the first one are weighted higher than those before it.

    Output columns are the key, ``token_no`` (1-based), ``token`` and ``valence``.
    """
    filtered_df = _explode_tokens(texts_df, lexicon, key, ["tokens"]).filter(
        "listed IS NOT NULL OR token_no = 0"
    )
    first_valence = f"first(valence) OVER (PARTITION BY {key}, {_CONTEXT_KEY_COLUMNS[context]} ORDER BY token_no)"
    match_struct = f"named_struct('token_no', token_no, 'valence', {rules.sql_quantize(f'{first_valence} * {CONTRAST_WEIGHT}')})"
    per_text_df = (
        _apply_valence_rules(filtered_df, lexicon, key)
        .selectExpr(key, "tokens", f"IF(token_no > 0, {match_struct}, NULL) AS hit")
        .groupBy(key)
        .agg(
            F.expr("first(tokens) IGNORE NULLS AS tokens"),
            F.collect_list("hit").alias("hits"),
        )
    )
    # Unmatched tokens, which are the majority, bypass the rules and the window sort.
    unmatched_positions = (
        "array_except(transform(tokens, (token, place) -> place + 1), hits.token_no)"
    )
    zero_valences = f"transform({unmatched_positions}, number -> named_struct('token_no', number, 'valence', 0D))"
    exploded_df = per_text_df.selectExpr(
        key, "tokens", f"inline(hits || {zero_valences})"
    )
    return exploded_df.selectExpr(
        key, "token_no", "tokens[token_no - 1] AS token", "valence"
    )


def score_sentiment(
    texts_df: DataFrame,
    lexicon: Lexicon,
    key: str = "review_id",
    context: Context = "first",
) -> DataFrame:
    """Replace ``text`` with four sentiment scores that aggregate :func:`token_valences`.

    ``sentiment_neg``, ``sentiment_neu`` and ``sentiment_pos`` are proportions rounded to three
    decimals. ``sentiment_compound`` is the summed valence normalized to [-1, 1] and rounded to four
    decimals. A text without tokens scores 0 on all four. All other columns are preserved.
    """
    passthrough_cols = [name for name in texts_df.columns if name not in (key, "text")]
    header_cols = [*passthrough_cols, "emphasis", "token_count"]
    filtered_df = _explode_tokens(texts_df, lexicon, key, header_cols).filter(
        "listed IS NOT NULL OR token_no = 0"
    )
    token_stats_df = (
        _apply_valence_rules(filtered_df, lexicon, key)
        .groupBy(key, _CONTEXT_KEY_COLUMNS[context], *header_cols)
        .agg(
            F.expr("min_by(valence, token_no) AS valence"),
            F.expr("count(*) AS occurrences"),
            F.expr(f"sum(BIGINT(2 * {CONTRAST_WEIGHT})) AS halves"),
        )
    )
    # Use decimals because the fixed-point sum for a very long text overflows 64 bits.
    scaled_valence = f"CAST(rint(abs(valence) * {FIXED_POINT_SCALE // 2}) AS DECIMAL(26)) * CAST(halves AS DECIMAL(11))"
    totals_df = token_stats_df.groupBy(key).agg(
        *(F.expr(f"first({name}) IGNORE NULLS AS {name}") for name in header_cols),
        F.expr("sum(IF(valence > 0, occurrences, 0)) AS positive_count"),
        F.expr("sum(IF(valence < 0, occurrences, 0)) AS negative_count"),
        F.expr(f"sum(IF(valence > 0, {scaled_valence}, 0)) AS positive_sum"),
        F.expr(f"sum(IF(valence < 0, {scaled_valence}, 0)) AS negative_sum"),
    )
    return _compute_scores(totals_df, [key, *passthrough_cols])


def _explode_tokens(
    texts_df: DataFrame, lexicon: Lexicon, key: str, header_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode texts into one row per token, with its neighbours and lexicon valence (``listed``).

    ``listed`` is null for boosters and words outside the lexicon. Each text also gets a header row
    with ``token_no`` 0 and a null token. ``header_cols`` are populated only on that row, so they
    can be wide and do not need to be joined back afterwards.
    """
    is_but = (
        "transform(tokens, token -> octet_length(token) = 3 AND lower(token) = 'but')"
    )
    tokenized_df = texts_df.withColumn(
        "tokens", sentiment_tokens(F.expr("coalesce(text, '')"))
    )
    annotated_df = tokenized_df.selectExpr(
        "*",
        "size(tokens) AS token_count",
        f"forall(tokens, token -> token RLIKE r'{UPPER_CASE_PATTERN}') AS all_caps",
        f"array_position({is_but}, true) AS but_no",
        f"{rules.emphasis('text')} AS emphasis",
    )
    tokens_df = annotated_df.selectExpr(
        "*", "posexplode(array(NULL) || tokens) AS (token_no, token)"
    )
    tokens_df = tokens_df.selectExpr(
        key,
        *(
            f"get(tokens, token_no + {offset - 1}) AS {name}"
            for offset, name in TOKEN_COLUMN_BY_OFFSET.items()
            if offset
        ),
        *(f"IF(token_no = 0, {name}, NULL) AS {name}" for name in header_cols),
        *("all_caps", "but_no", "token_no", "token", "lower(token) AS word"),
    )
    return lexicon.words.join_to(
        tokens_df, ["word"], spread_by=[key, "token_no"]
    ).selectExpr(
        "* EXCEPT (entry)", "IF(entry.step IS NULL, entry.valence, NULL) AS listed"
    )


def _with_modifiers(tokens_df: DataFrame, lexicon: Lexicon, key: str) -> DataFrame:
    """Add ``modifiers`` (the three preceding tokens, nearest first) and their lexicon ``entries``.

    A modifier is null if the token is missing or has its own valence, as such words do not modify.
    """
    input_cols = tokens_df.columns
    prev_cols = (
        TOKEN_COLUMN_BY_OFFSET[-1],
        TOKEN_COLUMN_BY_OFFSET[-2],
        TOKEN_COLUMN_BY_OFFSET[-3],
    )
    for name in prev_cols:
        word_lookup = lexicon.words.renamed(f"{name}_word", f"{name}_entry")
        tokens_df = word_lookup.join_to(
            tokens_df, F.expr(f"lower({name}) = {name}_word"), [key, "token_no"]
        )
    modifiers = ", ".join(
        f"IF({name}_entry.valence IS NULL, lower({name}), NULL)" for name in prev_cols
    )
    entries = ", ".join(f"{name}_entry" for name in prev_cols)
    return tokens_df.selectExpr(
        *input_cols, f"array({modifiers}) modifiers", f"array({entries}) entries"
    )


def _apply_valence_rules(tokens_df: DataFrame, lexicon: Lexicon, key: str) -> DataFrame:
    """Add each token's ``valence`` after applying all rules that depend on neighbouring tokens."""
    tokens_df = _with_modifiers(tokens_df, lexicon, key)
    for span in rules.IDIOM_SPANS:
        entry_col = rules.span_entry_column(span)
        join_condition = F.expr(f"{rules.sql_span_phrase(span)} = {entry_col}_phrase")
        phrase_lookup = lexicon.phrases.renamed(f"{entry_col}_phrase", entry_col)
        tokens_df = phrase_lookup.join_to(
            tokens_df, join_condition, spread_by=[key, "token_no"]
        )
    valence_expr = rules.sql_apply_phrase_rules(rules.sql_contextual_valence())
    return tokens_df.selectExpr(
        "*", f"IF(listed IS NULL OR {IS_KIND_OF}, 0D, {valence_expr}) AS valence"
    )


def _compute_scores(totals_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Compute the three proportions and the compound score from each text's fixed-point totals."""
    net_expr = "(positive_sum - negative_sum)"
    components_df = totals_df.selectExpr(
        *passthrough_cols,
        "emphasis",
        f"({net_expr} + signum({net_expr}) * emphasis) / {FIXED_POINT_SCALE} AS net",
        f"positive_sum + positive_count * {FIXED_POINT_SCALE}BD AS positive",
        f"negative_sum + negative_count * {FIXED_POINT_SCALE}BD AS negative",
        f"(token_count - positive_count - negative_count) * {FIXED_POINT_SCALE}BD AS neutral",
    )
    denominator = "greatest(positive + negative + neutral + IF(positive = negative, 0, emphasis), 1)"

    def sql_proportion(numerator: str) -> str:
        return (
            f"((2000 * ({numerator}) + {denominator}) DIV (2 * {denominator})) / 1000"
        )

    return components_df.selectExpr(
        *passthrough_cols,
        f"{sql_proportion('negative + IF(negative > positive, emphasis, 0)')} AS sentiment_neg",
        f"{sql_proportion('neutral')} AS sentiment_neu",
        f"{sql_proportion('positive + IF(positive > negative, emphasis, 0)')} AS sentiment_pos",
        f"round(net / sqrt(net * net + {COMPOUND_SMOOTHING}), 4) AS sentiment_compound",
    )

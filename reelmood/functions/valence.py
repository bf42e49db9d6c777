"""SQL expressions for the rules that adjust a word's valence based on its context.

The expressions expect one row per token, with these columns:

- ``token`` and its neighbours (see :data:`TOKEN_COLUMN_BY_OFFSET`), and ``word``, the lowercased token;
- ``listed``, the token's lexicon valence;
- ``modifiers``, the three preceding tokens, lowercased, with null for lexicon words;
- ``entries``, the word list entries for those three: a booster ``step`` or a ``negates`` flag;
- one column per token span, named by :func:`span_entry_column`, set if the span is a known phrase;
- ``token_no``, and ``but_no``, the position of the first 'but' in the text, or 0 if there is none;
- ``all_caps``, whether every token in the text is uppercase.
"""

from reelmood.functions.literals import sql_doubles
from reelmood.functions.text import UPPER_CASE_PATTERN

# Empirical constants from the published VADER scoring rules.
ALL_CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
DAMPENER_STEP = 0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEVER_SO_NEAR, NEVER_SO_FAR = 1.5, 1.25
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_EMPHASIS = (0, 0.292, 0.584, 0.876, 1.168)
QUESTION_EMPHASIS = (0, 0, 0.36, 0.54, 0.96)

# Token spans around a word, as inclusive (start, end) offsets. Idioms are matched in this order.
IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
DAMPENER_SPANS = ((-3, -2), (-2, -1))

# With up to three decimal places in the word lists, no chain of rules yields more than twelve.
# Valences are quantized to this scale and summed as integers, so zeros, ties and halves are exact.
FIXED_POINT_SCALE = 10**12

TOKEN_COLUMN_BY_OFFSET = {
    -3: "back3",
    -2: "back2",
    -1: "back1",
    0: "token",
    1: "next1",
    2: "next2",
}

# 'kind' is a lexicon word, except in 'kind of'.
IS_KIND_OF = "(word = 'kind' AND lower(next1) <=> 'of')"

# Token weight based on its position before or after the first 'but'.
CONTRAST_WEIGHT = (
    f"CASE WHEN but_no IN (0, token_no) THEN 1D WHEN token_no < but_no THEN {BEFORE_BUT}D "
    f"ELSE {AFTER_BUT}D END"
)


def sql_contextual_valence() -> str:
    """Adjust the lexicon valence for all caps, then apply each modifier's boost and negation."""
    modifier = "modifiers[gap]"
    step = "entries[gap].step * IF(so_far < 0, -1, 1)"
    caps_boost = _sql_caps_boost("array(back1, back2, back3)[gap]", "so_far")
    boost = f"({step} + {caps_boost}) * {sql_doubles(BOOSTER_DECAY)}[gap]"
    factor = rf"""
        CASE WHEN gap = 1 AND back2 = 'never' AND back1 IN ('so', 'this') THEN {NEVER_SO_NEAR}D
             WHEN gap = 2 AND back3 = 'never' AND back2 IN ('so', 'this') THEN {NEVER_SO_FAR}D
             WHEN gap = 2 AND back1 IN ('so', 'this') THEN {NEVER_SO_FAR}D
             WHEN entries[gap].negates OR contains({modifier}, 'n\'t') THEN {NEGATION_FACTOR}D
             ELSE 1D END"""
    modified = sql_quantize(f"(so_far + coalesce({boost}, 0D)) * {factor}")
    initial_valence = sql_quantize(f"listed + {_sql_caps_boost('token', 'listed')}")
    merge_lambda = f"(so_far, gap) -> IF({modifier} IS NULL, so_far, {modified})"
    return f"aggregate(array(0, 1, 2), {initial_valence}, {merge_lambda})"


def span_entry_column(span: tuple[int, int]) -> str:
    """Return the name of the column holding a token span's word list entry."""
    return f"{TOKEN_COLUMN_BY_OFFSET[span[0]]}_to_{TOKEN_COLUMN_BY_OFFSET[span[1]]}"


def sql_span_phrase(span: tuple[int, int]) -> str:
    """Concatenate a span's tokens into a phrase, or null where phrase rules do not apply."""
    phrase = " || ' ' || ".join(
        TOKEN_COLUMN_BY_OFFSET[offset] for offset in range(span[0], span[1] + 1)
    )
    return f"IF(modifiers[2] IS NOT NULL, {phrase}, NULL)"


def sql_apply_phrase_rules(valence: str) -> str:
    """Adjust a valence for idioms, bigram dampeners such as 'sort of', and a preceding 'least'."""
    idiom_valences = ", ".join(
        f"{span_entry_column(span)}.idiom" for span in IDIOM_SPANS
    )
    is_dampened = " OR ".join(
        f"{span_entry_column(span)}.dampens" for span in DAMPENER_SPANS
    )
    negated_by_least = (
        "modifiers[0] = 'least' AND coalesce(lower(back2), '') NOT IN ('at', 'very')"
    )
    factor = f"IF({negated_by_least}, {NEGATION_FACTOR}D, 1D)"
    return sql_quantize(
        f"(coalesce({idiom_valences}, {valence}) - IF({is_dampened}, {DAMPENER_STEP}D, 0D)) * {factor}"
    )


def emphasis(text: str) -> str:
    """Return the sentiment boost from exclamation and question marks, in fixed-point units."""
    terms = []
    for mark, boost_by_count in (("!", EXCLAMATION_EMPHASIS), ("?", QUESTION_EMPHASIS)):
        count = f"coalesce(octet_length({text}) - octet_length(replace({text}, '{mark}')), 0)"
        literals = ", ".join(
            f"{round(boost * FIXED_POINT_SCALE)}L" for boost in boost_by_count
        )
        terms.append(f"array({literals})[least({count}, {len(boost_by_count) - 1})]")
    return " + ".join(terms)


def sql_quantize(valence: str) -> str:
    """Round a valence to fixed-point precision. Adding zero normalizes -0.0 to 0.0."""
    return f"rint(({valence}) * {FIXED_POINT_SCALE}D) / {FIXED_POINT_SCALE}D + 0D"


def _sql_caps_boost(token: str, valence: str) -> str:
    """Return the valence boost for an uppercase token, or 0 if the entire text is uppercase."""
    is_emphasized = f"NOT all_caps AND {token} RLIKE r'{UPPER_CASE_PATTERN}'"
    return f"IF({is_emphasized}, IF({valence} > 0, {ALL_CAPS_BOOST}D, -{ALL_CAPS_BOOST}D), 0D)"

"""Decoding of raw review bytes, and tokenizers for sentiment scoring and vocabularies."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation stripped from a word when it is either leading or trailing, but not both.
EDGE_PUNCTUATION = (
    ".",
    "!",
    "?",
    ",",
    ";",
    ":",
    "-",
    "'",
    '"',
    "!!",
    "!!!",
    "??",
    "???",
    "?!?",
    "!?!",
    "?!?!",
    "!?!?",
)

# Vocabulary word delimiters. The apostrophe is excluded so that "didn't" is not split.
WORD_SEPARATORS = " \t\n" + string.punctuation.replace("'", "")

# Matches a token with at least one cased letter, where all cased letters are uppercase.
UPPER_CASE_PATTERN = (
    r"^(?=[^\p{IsLowercase}\p{IsTitlecase}]*+\z)\P{IsUppercase}*+\p{IsUppercase}"
)

_NON_WHITESPACE = r"\P{IsWhite_Space}"
_TOKEN_END = f"(?!{_NON_WHITESPACE})"
_TOKEN_BODY = r"[^\p{IsWhite_Space}\p{Punct}]{2,}"
_PUNCTUATION_PATTERN = "(?:" + "|".join(map(re.escape, EDGE_PUNCTUATION)) + ")"

# Each match consumes one whitespace-delimited chunk and captures its token. The branches starting
# with \w are only a fast path that lets ASCII words skip the more expensive Unicode classes.
_TOKEN_PATTERN = (
    rf"(?:(?=\w)|{_PUNCTUATION_PATTERN}(?={_TOKEN_BODY}{_TOKEN_END})|)"
    rf"((?>\w{{2,}})(?= )|(?>{_TOKEN_BODY})(?={_PUNCTUATION_PATTERN}{_TOKEN_END})|{_NON_WHITESPACE}{{2,}})"
    rf"{_NON_WHITESPACE}* ?"
)


def is_decodable(binary_col: str) -> Column:
    """Check whether a binary column is null or valid UTF-8."""
    return F.is_valid_utf8(decode_text(binary_col))


def decode_text(binary_col: str) -> Column:
    """Decode a binary column, mapping null to an empty string. Check :func:`is_decodable` first."""
    return F.expr(f"coalesce(CAST({binary_col} AS STRING), '')")


def sentiment_tokens(text: Column | str) -> Column:
    """Tokenize text for lexicon scoring, preserving order and case.

    Splits on Unicode whitespace and drops single-character tokens. One leading or trailing
    :data:`EDGE_PUNCTUATION` entry is stripped from an otherwise punctuation-free word. Other
    tokens, such as emoticons, are left intact.
    """
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1)


def has_mixed_caps(tokens: Column | str) -> Column:
    """Check whether some, but not all, tokens in an array are uppercase."""
    has_uppercase = F.exists(tokens, lambda token: token.rlike(UPPER_CASE_PATTERN))
    return has_uppercase & F.exists(
        tokens, lambda token: ~token.rlike(UPPER_CASE_PATTERN)
    )


def words(text: Column | str) -> Column:
    """Split text into lowercase words for vocabularies and sequences, preserving order."""
    return F.array_remove(F.split(F.lower(text), f"[{re.escape(WORD_SEPARATORS)}]"), "")

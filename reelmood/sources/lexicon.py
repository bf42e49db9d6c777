"""Lookup tables for lexicon-based sentiment scoring."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators.joins import Dimension, broadcast_if_small
from reelmood.sources.inputs import read_input

# Matches a word, a tab and a plain decimal, followed by more fields or trailing whitespace.
_ENTRY_PATTERN = r"(?U)^\s*+([^\t]+)\t([-+]?[0-9]+(?:\.[0-9]+)?)(?:\t|\s*\z)"


@dataclass(frozen=True)
class Lexicon:
    """Word and phrase dimension tables, of any size, for joining to tokens.

    Attributes:
        words: Maps each ``word`` to an ``entry`` struct with its ``valence``, its booster
            ``step`` for a following word, and a ``negates`` flag. Inapplicable fields are null.
        phrases: Maps each ``phrase`` to an ``entry`` struct with its ``idiom`` valence and
            whether it ``dampens`` a following word.
    """

    words: Dimension
    phrases: Dimension

    @classmethod
    def of(
        cls, valences: DataFrame, terms: DataFrame, lines: DataFrame | None = None
    ) -> Self:
        """Build a lexicon from ``word, valence`` rows and a table with the ``rule_terms`` schema.

        ``lines`` optionally holds the raw lexicon lines, which are cheaper to count than
        ``valences`` for the broadcast size check.
        """
        modifiers = terms.selectExpr(
            "term AS word",
            "NULL AS valence",
            "IF(term_kind = 'booster', weight, NULL) AS step",
            "term_kind = 'negator' AS negates",
        )
        entry = F.struct(
            *(F.max(name).alias(name) for name in ("valence", "step", "negates"))
        )
        words = modifiers.union(
            valences.selectExpr("word", "valence", "NULL", "NULL")
        ).groupBy("word")
        phrases = terms.filter("contains(term, ' ')").selectExpr(
            "term AS phrase",
            "struct(IF(term_kind = 'idiom', weight, NULL) AS idiom, "
            "term_kind = 'booster' AS dampens) AS entry",
        )
        lexicon_rows = (
            valences.select("word") if lines is None else lines.select("line_text")
        )
        size_bound_df = lexicon_rows.union(terms.select("term"))
        word_dim = Dimension.of(
            words.agg(entry.alias("entry")), bounded_by=size_bound_df
        )
        return cls(word_dim, Dimension(phrases, word_dim.is_small))


def parse_valences(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lexicon lines into one ``word, valence`` row per word.

    Headers, blank lines and lines without a plain decimal are skipped. Words are deduplicated by
    keeping the last valid line in the file.
    """
    entries = lines.filter(f"line_text RLIKE r'{_ENTRY_PATTERN}'").selectExpr(
        "line_no",
        f"regexp_extract(line_text, r'{_ENTRY_PATTERN}', 1) AS word",
        f"CAST(regexp_extract(line_text, r'{_ENTRY_PATTERN}', 2) AS DOUBLE) AS valence",
    )
    return entries.groupBy("word").agg(F.expr("max_by(valence, line_no) AS valence"))


def read_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the word valences, adding a broadcast hint if the lexicon file is small enough."""
    lines = read_input(spark, data_dir, "lexicon_lines")
    return broadcast_if_small(parse_valences(lines), bounded_by=lines)


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the lexicon together with its boosters, negators and idioms."""
    lines = read_input(spark, data_dir, "lexicon_lines")
    return Lexicon.of(
        parse_valences(lines), read_input(spark, data_dir, "rule_terms"), lines
    )

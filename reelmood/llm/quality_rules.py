"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule has a default threshold, and each stratum (e.g. a language) multiplies all thresholds by
one scale factor. For every scale, an exact binomial test on the stratum's labelled good documents
checks whether the combined rules could exceed the allowed false rejection rate. The significance
level is split across strata (Bonferroni correction). Scales within a stratum are nested, so
fixed-sequence testing from loose to strict needs no further correction (Angelopoulos et al.,
"Learn then Test", 2021).

Uses only built-in Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.frames import (
    broadcast_if_light,
    let,
    lookup,
    unique_column_name,
    with_fields,
)
from reelmood.llm.words import WORD_PATTERN
from reelmood.operators.joins import broadcast_if_small
from reelmood.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rule name -> (metric expression, default threshold). Higher values mean worse text.
RULES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "capitals": ("n_capitals / word_chars", 0.3),
    "non_letters": ("1 - n_letters / word_chars", 0.25),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.6),
    "repeated_words": ("n_repeat_words / n_words", 0.5),
    "long_words": ("word_chars / n_words", 14.0),
    "short_words": ("n_words / word_chars", 0.4),
}

# Candidate threshold multipliers, from 0.25 (strictest) to 8 (loosest).
SCALES = tuple(2 ** (step / 4) for step in range(-8, 13))


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules, plus ``base_failed`` and ``text_hash``.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` and ``n_capitals``.
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``base_failed``: fewer than 50 words, or more than half of them repeated.

    Null text is treated as empty, so all its counts are zero and it fails the base rule. Texts are
    never truncated, and each row is processed independently.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "text_hash": F.xxhash64(text),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_df = with_fields(
        docs, let(all_words, lambda w: let(all_lines, lambda ls: build_metrics(w, ls)))
    )
    fails_base_rule = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics_df.withColumn("base_failed", F.expr(fails_base_rule))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting trigrams by hash makes duplicates adjacent in O(n log n). The sort is the most expensive
    part of computing the metrics, so it is skipped when all trigrams are distinct.
    """

    def hash_trigram(start: Column) -> Column:
        return F.xxhash64(words[start], words[start + 1], words[start + 2])

    def with_position(trigram_hash: Column, start: Column) -> Column:
        return F.struct(trigram_hash.alias("content"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_trigrams, index + step)["content"] for step in (-1, 1)
            )
            return (trigram["content"] == prev_hash) | (trigram["content"] == next_hash)

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    def count_repeats(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        sorted_trigrams = F.sort_array(F.transform(hashes, with_position))
        return F.when(all_distinct, 0).otherwise(
            let(sorted_trigrams, count_covered_words)
        )

    trigram_hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    return F.when(F.size(words) > 3, let(trigram_hashes, count_repeats)).otherwise(0)


def _worst_rule() -> Column:
    """Return the highest metric-to-threshold ratio as a struct of ``severity`` and ``rule``."""
    severities_sql = ", ".join(
        f"struct(({metric}) / {threshold}D AS severity, '{name}' AS rule)"
        for name, (metric, threshold) in RULES.items()
    )
    return F.expr(f"IF(n_words > 0, greatest({severities_sql}), NULL)")


def _stratum_key(stratum: str | Column) -> Column:
    """Wrap the stratum in a struct to make a null-safe join key."""
    stratum_col = F.col(stratum) if isinstance(stratum, str) else stratum
    return F.struct(stratum_col.cast("string").alias("name"))


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Compute the exact binomial CDF, ``P(X <= failures)``, accumulating in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k * (rate / (1 - rate)))
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-rate)
    initial = F.struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    initial = initial.cast("struct<term: double, total: double>")
    failure_counts = F.filter(F.sequence(F.lit(0), failures), lambda k: k > 0)
    return F.aggregate(
        failure_counts, initial, add_term, lambda acc: F.exp(acc["total"])
    )


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter ``docs`` to labelled rows, the only ones that need metrics for calibration."""
    return docs.join(broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi")


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str | Column = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the ``scale`` and per-rule cutoffs for each ``stratum`` with a certified scale.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). With the given confidence,
    jointly across all strata, the cutoffs reject at most ``max_false_rejection`` of the good
    documents that pass the base rule. The certified scale that misclassifies the fewest labelled
    documents is selected; ties go to the one closest to the default thresholds, then the looser one.

    Duplicate texts are not independent samples, so they are deduplicated and count as good if any
    copy is labelled good. Null ids and other label values are ignored. Null is its own stratum.
    Strata with too few good documents to certify any scale are omitted.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "the rate must be between 0 and 1, and the confidence between 0.5 and 1"
        )
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    base_passed_df = metrics_df.filter("NOT base_failed").select(
        "doc_id",
        "text_hash",
        _stratum_key(stratum)["name"].alias("stratum"),
        _worst_rule()["severity"].alias("severity"),
    )
    examples = base_passed_df.join(valid_labels, "doc_id").groupBy(
        "stratum", "text_hash", "severity"
    )
    rejections_sql = ", ".join(
        f"struct({scale!r}D AS scale, "
        f"count_if(is_good AND severity > {scale!r}D) AS good_rejected, "
        f"count_if(NOT is_good AND severity > {scale!r}D) AS bad_rejected)"
        for scale in SCALES
    )
    strata = examples.agg((F.max("quality") == 1).alias("is_good")).groupBy("stratum")
    strata = strata.agg(
        F.expr("count_if(is_good) AS good"),
        F.expr("count_if(NOT is_good) AS bad"),
        F.expr(f"array({rejections_sql}) AS rejections"),
    )
    strata = materialize(strata, "rejections")

    alpha = (1 - confidence) / max(strata.count(), 1)
    candidates = strata.select("stratum", "good", "bad", F.inline("rejections"))
    p_value = binomial_tail(F.col("good_rejected"), F.col("good"), max_false_rejection)
    below_rate = F.col("good_rejected") < F.col("good") * max_false_rejection
    certified_df = candidates.withColumn("p_value", F.when(below_rate, p_value)).filter(
        f"p_value <= {alpha}D"
    )
    rank_key = F.expr(
        "struct(bad_rejected - good_rejected, -round(abs(log2(scale)), 6), scale)"
    )
    best_scales = certified_df.groupBy("stratum").agg(
        F.max_by(F.struct("*"), rank_key).alias("best")
    )
    cutoff_exprs = (
        f"best.scale * {threshold}D AS max_{name}"
        for name, (_, threshold) in RULES.items()
    )
    return materialize(best_scales.selectExpr("best.*", *cutoff_exprs), "cutoffs")


def evaluate_rules(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum: str | Column = "lang"
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (``base``, the rule furthest over its cutoff, or null).

    A metric equal to its cutoff passes. Strata without cutoffs apply only the base rule, which
    preserves the false rejection guarantee. Duplicate rows get the same result.
    """
    scale_lookup = cutoffs.select(
        _stratum_key("stratum").alias("key"), F.col("scale").alias("value")
    )
    scale_lookup = broadcast_if_light(scale_lookup, F.octet_length("key.name"))
    scale_col = unique_column_name(metrics_df, "scale")
    failed_rule = let(
        _worst_rule(),
        lambda worst: F.when(worst["severity"] > F.col(scale_col), worst["rule"]),
    )
    reason = F.when(F.col("base_failed"), "base").otherwise(failed_rule)
    result_df = lookup(
        metrics_df, _stratum_key(stratum), scale_lookup, scale_col
    ).withColumn("rejected_by", reason)
    return result_df.withColumn("kept", F.col("rejected_by").isNull()).drop(scale_col)


def drop_rejected(
    docs: DataFrame, cutoffs: DataFrame, stratum: str | Column = "lang"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_rules`, with only their original columns."""
    stratum_col = _stratum_key(stratum)["name"].alias("stratum")
    nested_df = docs.select(F.struct("*").alias("original"), "text", stratum_col)
    return (
        evaluate_rules(add_quality_metrics(nested_df), cutoffs, "stratum")
        .filter("kept")
        .select("original.*")
    )

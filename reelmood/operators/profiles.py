"""Data quality profiling of training inputs: uploads, raw corpus, features and lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.dates import utc_date
from reelmood.functions.text import is_decodable, sentiment_tokens
from reelmood.functions.vectors import feature_name, score_vector
from reelmood.operators.ranking import top_per_group
from reelmood.workspace import materialize


def audit_corpus(raw_df: DataFrame) -> DataFrame:
    """Count rows, distinct reviews, missing and undecodable texts, and label types per split.

    Texts are validated during the scan, so only a few flags per review are shuffled.
    """
    flags = {
        "null_texts": F.expr("text IS NULL"),
        "empty_texts": F.expr("length(text) = 0"),
        "invalid_texts": ~is_decodable("text"),
        "positives": F.expr("label = 1"),
        "negatives": F.expr("label = 0"),
        "unlabelled": F.expr("coalesce(label, -1) = -1"),
        "bad_labels": F.expr("label NOT IN (-1, 0, 1)"),
    }
    reviews = raw_df.withColumns(flags).groupBy("review_id", "split", *flags).count()
    return reviews.groupBy("split").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(*) AS review_count"),
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in flags),
    )


def audit_uploads(parsed_df: DataFrame) -> DataFrame:
    """Count parsed upload lines by day and ``outcome``: loaded, superseded or rejection reason.

    The latest valid line of each review is joined back on its unique ``line_id`` rather than on
    ``review_id``, so a frequently re-uploaded review does not become a hot key.
    """
    landed_date = utc_date("landed_at").alias("landed_date")
    projected_df = parsed_df.select(
        landed_date, "file_path", "line_id", "review_id", "reason"
    )
    lines = materialize(projected_df, "upload_lines")
    latest = (
        lines.filter("reason IS NULL")
        .groupBy("review_id")
        .agg(F.expr("max(line_id) AS won"))
    )
    outcome = F.expr(
        "coalesce(reason, IF(won IS NULL, 'superseded', 'loaded')) AS outcome"
    )
    return (
        lines.join(latest.select("won"), F.expr("line_id = won"), "left")
        .groupBy("landed_date", outcome)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT file_path) AS file_count"),
            F.expr("min(line_id) AS first_line_id"),
        )
    )


def training_shape(vectors: DataFrame) -> DataFrame:
    """Summarize row counts, feature width and class balance in one row. Accepts any ``label``."""
    label_filter = "FILTER (WHERE label IN (0, 1))"
    all_zero = "array_min(features) = 0 AND array_max(features) = 0"
    return vectors.selectExpr(
        "count(*) AS table_rows",
        f"count(*) {label_filter} AS training_rows",
        f"max(size(features)) {label_filter} AS feature_width",
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
        f"count_if({all_zero}) {label_filter} AS zero_vectors",
    )


def profile_features(scored_df: DataFrame, by: str) -> DataFrame:
    """Compute summary statistics and label correlation for each sentiment score per group."""
    values = scored_df.select(
        by, "label", F.posexplode(score_vector()).alias("position", "value")
    ).selectExpr(
        "*",
        "IF(label IN (0, 1), value, NULL) AS x",
        "IF(label IN (0, 1), label, NULL) y",
    )
    correlation = "covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))"
    return values.groupBy(by, feature_name("position").alias("feature")).agg(
        F.expr("count(*) AS review_count"),
        F.expr("avg(value) AS mean_value"),
        F.expr("stddev_pop(value) AS std_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("avg(value) FILTER (WHERE label = 1) AS positive_mean"),
        F.expr("avg(value) FILTER (WHERE label = 0) AS negative_mean"),
        F.expr(
            f"IF(min(x) < max(x) AND min(y) < max(y), {correlation}, NULL) label_correlation"
        ),
    )


def lexicon_usage(
    reviews: DataFrame, valences: DataFrame, key: str = "review_id"
) -> DataFrame:
    """Count uses of each lexicon word and flag whether its valence ``agrees`` with the labels."""
    tokens = reviews.select(
        key, "label", F.explode(sentiment_tokens("text")).alias("token")
    )
    usage_df = (
        tokens.selectExpr(key, "label", "lower(token) AS word")
        .join(valences, "word", "left_semi")
        .groupBy(key, "label", "word")
        .count()
        .groupBy("word")
        .agg(
            F.expr("sum(count) AS occurrences"),
            F.expr("count_if(label = 1) AS positive_reviews"),
            F.expr("count_if(label = 0) AS negative_reviews"),
        )
    )
    count_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in usage_df.columns[1:]
    ]
    report = (
        valences.unionByName(usage_df, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.expr("max(valence) AS valence"), *count_exprs)
    )
    sign_agreement = "signum(valence) * signum(positive_reviews - negative_reviews)"
    return report.selectExpr("*", f"nullif({sign_agreement}, 0) > 0 AS agrees")


def lexicon_gaps(
    reviews: DataFrame, valences: DataFrame, min_reviews: int = 5, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` out-of-lexicon words most strongly associated with each label.

    ``lift`` is the ratio of a word's smoothed rates in positive and in negative reviews.
    """
    positives, negatives = reviews.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    distinct_words = F.array_distinct(F.transform(sentiment_tokens("text"), F.lower))
    candidates = (
        reviews.select("label", F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count_if(label = 1) AS positive_reviews"),
            F.expr("count_if(label = 0) AS negative_reviews"),
        )
        .filter(f"positive_reviews + negative_reviews >= {min_reviews}")
        .join(valences, "word", "left_anti")
    )
    numerator = f"(positive_reviews + 1) * {negatives + 2}BD"
    denominator = f"(negative_reviews + 1) * {positives + 2}BD"
    lift_df = candidates.filter(f"{numerator} <> {denominator}").selectExpr(
        "*",
        f"IF({numerator} > {denominator}, 'positive', 'negative') AS leaning",
        f"DOUBLE({numerator}) / DOUBLE({denominator}) AS lift",
    )
    # Class sizes are the same for every word. Omitting them keeps equal ratios exactly tied.
    odds = "(positive_reviews + 1) / (negative_reviews + 1) * IF(leaning = 'positive', -1, 1)"
    order_by = f"{odds}, positive_reviews + negative_reviews DESC, word"
    ranked_df = top_per_group(lift_df, ["leaning"], order_by, top_n, "word_rank")
    return ranked_df.select("leaning", "word_rank", *candidates.columns, "lift")

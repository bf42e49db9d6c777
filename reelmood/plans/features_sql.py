"""DuckDB SQL for the feature table and training data queries that have exact results."""

from reelmood.plans.corpus_sql import REVIEW_INGEST
from reelmood.plans.evaluation_sql import JUDGED_PREDICTIONS
from reelmood.plans.sentiment_sql import SCORED_REVIEWS, score_texts
from reelmood.plans.sequences_sql import REVIEW_WORDS, VOCABULARY, encode_texts

EDITED_REVIEWS = """
SELECT review_id, film_id, split, text, label, posted_at
FROM reviews ANTI JOIN review_edits USING (review_id)
UNION ALL
SELECT review_id, NULL, split, text, label, NULL
FROM review_edits
QUALIFY 1 = row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC)
    AND NOT is_deleted
"""


def _feature_table(vocabulary: str) -> str:
    return f"""
    SELECT sentiment_neg, sentiment_neu, sentiment_pos, sentiment_compound,
           scored.label AS labels, padded_sequences, review_id
    FROM ({SCORED_REVIEWS}) scored JOIN ({encode_texts(REVIEW_WORDS, vocabulary)}) USING (review_id)
    WHERE scored.split = 'train'
    """


FEATURE_TABLE_BUILD = _feature_table(VOCABULARY)

FEATURE_TABLE_REPLACE = f"""
WITH edited AS ({EDITED_REVIEWS})
SELECT * FROM (WITH reviews AS (FROM edited) {FEATURE_TABLE_BUILD})
"""

FEATURE_TABLE_UPSERT = f"""
WITH edited AS ({EDITED_REVIEWS}), first_vocabulary AS ({VOCABULARY})
SELECT * FROM (WITH reviews AS (FROM edited) {_feature_table("FROM first_vocabulary")})
"""

INGEST_TO_FEATURES = f"""
WITH reviews AS (
    SELECT review_id, NULL AS film_id, split, encode(text) AS text, label, NULL AS posted_at
    FROM ({REVIEW_INGEST})
)
{FEATURE_TABLE_BUILD}
"""

FEATURE_HISTORY = f"""
WITH arrivals AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY review_id, edited_at NULLS FIRST, edit_id) AS state
    FROM (SELECT review_id, edit_id, edited_at, received_at, is_deleted, split, text, label
          FROM review_edits
          UNION
          SELECT review_id, NULL, NULL, received_at, false, split, text, label FROM reviews)
), deciding AS (
    SELECT * FROM arrivals
    QUALIFY state = max(state) OVER (PARTITION BY review_id ORDER BY received_at)
), periods AS (
    SELECT *, lead(received_at) OVER (PARTITION BY review_id ORDER BY state) AS valid_to
    FROM deciding
)
SELECT p.review_id, received_at AS valid_from, valid_to, edit_id,
       sentiment_neg, sentiment_neu, sentiment_pos, sentiment_compound, p.label AS labels
FROM periods p JOIN ({score_texts("arrivals", "state", "text")}) s ON s.review_id = p.state
WHERE p.split = 'train' AND NOT is_deleted
"""

TRAINING_SPLIT = f"SELECT * FROM ({SCORED_REVIEWS}) WHERE split = 'train'"

FEATURE_LOOKUP = f"""
SELECT prediction_id, review_id, split IS NOT NULL AS is_found,
       sentiment_neg, sentiment_neu, sentiment_pos, sentiment_compound, label AS labels
FROM (SELECT DISTINCT prediction_id, review_id FROM prediction_log)
LEFT JOIN ({TRAINING_SPLIT}) USING (review_id)
"""

FEATURE_PROFILE = f"""
SELECT split, feature, count(*) AS review_count, avg(v) AS mean_value, stddev_pop(v) AS std_value,
       min(v) AS min_value, max(v) AS max_value,
       avg(v) FILTER (label = 1) AS positive_mean, avg(v) FILTER (label = 0) AS negative_mean,
       nullif(corr(v, label) FILTER (label IN (0, 1)), 'NaN'::DOUBLE) AS label_correlation
FROM (SELECT split, label, unnest(['neg', 'neu', 'pos', 'compound']) AS feature,
             unnest(features) AS v
      FROM ({SCORED_REVIEWS}))
GROUP BY split, feature
"""

TRAINING_SET = (
    f"SELECT review_id, features, label FROM ({TRAINING_SPLIT}) WHERE label IN (0, 1)"
)

TRAINING_SHAPE = f"""
SELECT count(*) AS table_rows, count(*) FILTER (label IN (0, 1)) AS training_rows,
       CASE WHEN training_rows > 0 THEN 4 END AS feature_width,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       count(*) FILTER (label IN (0, 1) AND features = [0, 0, 0, 0]) AS zero_vectors
FROM ({TRAINING_SPLIT})
"""

RETRAINING_SET = f"""
SELECT review_id, features, verdict AS label, judged,
       coalesce(scored.label IN (0, 1) AND scored.label <> verdict, false) AS contradicts_corpus
FROM ({SCORED_REVIEWS}) scored
JOIN (SELECT review_id, count(*) AS judged, last(label ORDER BY labelled_at, prediction_id) verdict
      FROM ({JUDGED_PREDICTIONS}) GROUP BY review_id) USING (review_id)
WHERE split <> 'test'
"""

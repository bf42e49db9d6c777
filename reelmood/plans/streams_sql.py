"""DuckDB SQL for the expected final output of the streaming jobs."""

from reelmood.plans.corpus_sql import REVIEW_INGEST
from reelmood.plans.deployment_sql import CLASSIFIED_REVIEWS
from reelmood.plans.evaluation_sql import VALID_PREDICTIONS
from reelmood.plans.features_sql import FEATURE_TABLE_UPSERT
from reelmood.plans.monitoring_sql import (
    CALLS,
    PREDICTED_DATE,
    population_stability_index,
)
from reelmood.plans.sentiment_sql import SCORED_REVIEWS

STREAM_REVIEW_INGEST = REVIEW_INGEST

STREAM_FEATURE_UPSERT = FEATURE_TABLE_UPSERT

STREAM_REVIEW_SCORES = f"""
SELECT review_id, sentiment_neg, sentiment_neu, sentiment_pos, sentiment_compound,
       model_version, probability, (probability > 0.5)::INTEGER AS predicted_class
FROM ({CLASSIFIED_REVIEWS})
"""

STREAM_FILM_SENTIMENT = f"""
SELECT film_id, count(*) AS review_count,
       count(*) FILTER (sentiment_compound > 0) AS favourable,
       count(*) FILTER (sentiment_compound < 0) AS unfavourable,
       avg(sentiment_compound) AS mean_compound, max(posted_at) AS last_posted_at
FROM ({SCORED_REVIEWS})
WHERE film_id IS NOT NULL
GROUP BY film_id
"""

STREAM_SERVING_HEALTH = f"""
SELECT model_name, to_timestamp(900 * (floor(epoch(predicted_at) / 900) - back)) AS window_start,
       count(*) AS calls, count(*) FILTER (failed) AS failures,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms,
       failures >= 3 AND 5 * failures >= calls AS is_outage
FROM (SELECT *, unnest(range(4)) AS back FROM ({CALLS}))
GROUP BY 1, 2
"""

STREAM_FEEDBACK_ACCURACY = f"""
SELECT model_name, {PREDICTED_DATE} AS predicted_date, count(*) AS pairs,
       count(*) FILTER (label = (probability > 0.5)::INTEGER) AS agreeing,
       agreeing / pairs AS accuracy,
       avg(epoch_us(labelled_at) - epoch_us(predicted_at)) / 3_600_000_000 AS mean_delay_hours
FROM ({VALID_PREDICTIONS}) JOIN (SELECT DISTINCT * FROM label_feedback) USING (prediction_id)
WHERE label IN (0, 1)
  AND epoch_us(labelled_at) - epoch_us(predicted_at) BETWEEN 0 AND 168 * 3_600_000_000
GROUP BY 1, 2
"""

STREAM_FEATURE_DRIFT = f"""
SELECT period AS requested_date, feature, requests, psi, requests >= 100 AND psi > 0.2 AS drifted
FROM ({population_stability_index("day")})
"""

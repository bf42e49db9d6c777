"""DuckDB SQL for the film queries."""

from reelmood.plans.deployment_sql import CLASSIFIED_REVIEWS
from reelmood.plans.sentiment_sql import SCORED_REVIEWS

FILM_SENTIMENT = f"""
SELECT film_id, count(*) AS review_count, avg(sentiment_compound) AS mean_compound,
       avg((probability > 0.5)::INTEGER) AS predicted_positive_share,
       avg(label) FILTER (label IN (0, 1)) AS labelled_positive_share,
       first(review_id ORDER BY sentiment_compound DESC, review_id) AS best_review_id,
       first(review_id ORDER BY sentiment_compound, review_id) AS worst_review_id
FROM ({CLASSIFIED_REVIEWS})
WHERE film_id IS NOT NULL
GROUP BY film_id
"""

FILM_SENTIMENT_TREND = f"""
SELECT DISTINCT ON (film_id, posted_date) film_id, posted_date,
       count(*) OVER one_day AS review_count, avg(sentiment_compound) OVER one_day AS mean_compound,
       count(*) OVER seven_days AS review_count_7d,
       avg(sentiment_compound) OVER seven_days AS mean_compound_7d
FROM (SELECT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_date FROM ({SCORED_REVIEWS}))
WHERE film_id IS NOT NULL AND posted_at IS NOT NULL
WINDOW one_day AS (PARTITION BY film_id, posted_date),
       seven_days AS (PARTITION BY film_id ORDER BY posted_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

"""DuckDB SQL for the monitoring queries that have exact results."""

from reelmood.plans.corpus_sql import CHECKED_UPLOADS, REVIEW_INGEST
from reelmood.plans.deployment_sql import (
    MEAN_LOSS,
    VALID_REQUESTS,
    version_as_of,
    with_prediction_as_of,
)
from reelmood.plans.evaluation_sql import (
    IS_PROBABILITY,
    JUDGED_PREDICTIONS,
    VALID_PREDICTIONS,
)
from reelmood.plans.features_sql import TRAINING_SPLIT
from reelmood.plans.sentiment_sql import score_texts

PREDICTED_DATE = "make_timestamp(epoch_us(predicted_at))::DATE"

CALLS = f"SELECT DISTINCT *, {IS_PROBABILITY} IS NOT TRUE AS failed FROM prediction_log"

PERFORMANCE_MONITOR = f"""
SELECT model_name, model_version, {PREDICTED_DATE} AS predicted_date, count(*) AS predictions,
       avg((probability > 0.5)::INTEGER) AS positive_rate, count(label) AS judged,
       avg(is_correct::INTEGER) AS accuracy, {MEAN_LOSS} AS loss
FROM ({VALID_PREDICTIONS})
LEFT JOIN (SELECT prediction_id, label, is_correct FROM ({JUDGED_PREDICTIONS}))
    USING (prediction_id)
GROUP BY 1, 2, 3
"""

FEEDBACK_COVERAGE = f"""
SELECT model_name, date_trunc('week', {PREDICTED_DATE})::DATE AS week_start,
       count(*) AS predictions, count(*) FILTER (opinions > 0) AS judged,
       count(*) FILTER (opinions = 2) AS disputed,
       avg(sign(opinions)) FILTER (probability > 0.5) AS positive_coverage,
       avg(sign(opinions)) FILTER (probability <= 0.5) AS negative_coverage
FROM (SELECT *, (SELECT count(DISTINCT label) FROM label_feedback f
                 WHERE f.prediction_id = p.prediction_id AND label IN (0, 1)) AS opinions
      FROM ({VALID_PREDICTIONS}) p)
GROUP BY 1, 2
"""

SERVING_HEALTH = f"""
SELECT * EXCLUDE (sorted), failures / calls AS failure_rate,
       sorted[(50 * len(sorted) + 99) // 100] AS p50_ms,
       sorted[(95 * len(sorted) + 99) // 100] AS p95_ms,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_ms,
       sorted[-1] AS max_ms
FROM (SELECT model_name, {PREDICTED_DATE} AS predicted_date, count(*) AS calls,
             count(*) FILTER (failed) AS failures,
             list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS sorted
      FROM ({CALLS})
      GROUP BY 1, 2)
"""

ACCURACY_ALERTS = f"""
WITH judged AS (SELECT *, {PREDICTED_DATE} AS served FROM ({JUDGED_PREDICTIONS})),
calendar AS (
    SELECT model_name,
           unnest(generate_series(min(served), max(served), INTERVAL 1 DAY))::DATE AS today
    FROM judged GROUP BY model_name
), degraded AS (
    SELECT model_name, today,
           count(*) FILTER (served > today - 7) AS recent,
           count(*) FILTER (served > today - 7 AND is_correct) AS recent_hits,
           count(*) FILTER (served <= today - 7) AS past,
           count(*) FILTER (served <= today - 7 AND is_correct) AS past_hits
    FROM calendar JOIN judged USING (model_name)
    WHERE served <= today
    GROUP BY model_name, today
    HAVING recent >= 30 AND past >= 30
       AND 20 * (past_hits * recent - recent_hits * past) > recent * past
)
SELECT model_name, min(today) AS first_date, max(today) AS last_date, count(*)::INT AS day_count,
       min(recent_hits / recent) AS lowest_accuracy
FROM (SELECT *, today - row_number() OVER (PARTITION BY model_name ORDER BY today)::INTEGER AS run
      FROM degraded)
GROUP BY model_name, run
"""

STALE_SERVING_AUDIT = f"""
SELECT model_name, model_version, served_as, count(*) AS calls,
       min(predicted_at) AS first_at, max(predicted_at) AS last_at
FROM (SELECT *, CASE model_version
                WHEN {version_as_of("p.model_name", "Production", "predicted_at")} THEN 'production'
                WHEN {version_as_of("p.model_name", "Staging", "predicted_at")} THEN 'staging'
                ELSE 'stale' END AS served_as
      FROM ({CALLS}) p)
GROUP BY 1, 2, 3
"""

PREDICTION_DRIFT = f"""
WITH weekly AS (
    SELECT model_name, date_trunc('week', {PREDICTED_DATE})::DATE AS week_start, probability
    FROM ({VALID_PREDICTIONS})
), gaps AS (
    SELECT *, abs(sum(own) OVER below / nullif(sum(own) OVER whole, 0)
                  - sum(1 - own) OVER below / nullif(sum(1 - own) OVER whole, 0)) AS gap
    FROM (SELECT *, 1 AS own FROM weekly
          UNION ALL SELECT model_name, week_start + 7, probability, 0 FROM weekly)
    WINDOW whole AS (PARTITION BY model_name, week_start),
           below AS (PARTITION BY model_name, week_start ORDER BY probability)
)
SELECT model_name, week_start, count(*) FILTER (own = 1) AS predictions,
       avg(probability) FILTER (own = 1) AS mean_probability, max(gap) AS ks_distance
FROM gaps
GROUP BY model_name, week_start
HAVING predictions > 0
"""


def population_stability_index(time_unit: str) -> str:
    """Return SQL for ``requests`` and ``psi`` per ``feature`` and ``period`` ('day' or 'week')."""
    unpivoted_features = (
        "unnest(['neg', 'neu', 'pos', 'compound']) AS feature, unnest(features) AS v"
    )
    bin_proportions = (
        "list_transform(range(10), lambda k: "
        "greatest(len(list_filter(bins, lambda bin: bin = k)) / len(bins), 0.0001))"
    )
    bins = "list(len(list_filter(edges, lambda edge: edge < v))) AS bins"
    return f"""
    WITH baseline AS (SELECT {unpivoted_features} FROM ({TRAINING_SPLIT})),
    incoming AS (
        SELECT date_trunc('{time_unit}', make_timestamp(epoch_us(requested_at)))::DATE AS period,
               {unpivoted_features}
        FROM ({VALID_REQUESTS})
    ), deciles AS (
        SELECT feature,
               list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
        FROM (SELECT feature, list(v ORDER BY v) AS sorted FROM baseline GROUP BY feature)
    ), expected AS (
        SELECT feature, {bin_proportions} AS b
        FROM (SELECT feature, {bins} FROM baseline JOIN deciles USING (feature) GROUP BY 1)
    ), observed AS (
        SELECT period, feature, len(bins) AS requests, {bin_proportions} AS c
        FROM (SELECT period, feature, {bins}
              FROM incoming JOIN deciles USING (feature) GROUP BY 1, 2)
    )
    SELECT period, feature, requests,
           list_sum(list_transform(c, lambda now, k: (now - b[k]) * ln(now / b[k]))) AS psi
    FROM observed JOIN expected USING (feature)
    """


FEATURE_DRIFT_PSI = f"""
SELECT period AS week_start, feature, requests, psi, psi > 0.2 AS drifted
FROM ({population_stability_index("week")})
"""

TRAINING_SERVING_SKEW = f"""
WITH served AS (
    SELECT DISTINCT prediction_id, features AS vector,
           (len(vector) = 4 AND len(list_filter(vector, lambda x: isfinite(x))) = 4) IS TRUE AS ok
    FROM served_features
), compared AS (
    SELECT *, CASE WHEN ok THEN list_transform(features, lambda x, i: round(vector[i] - x, 9)) END g
    FROM ({CALLS}) LEFT JOIN served USING (prediction_id)
    LEFT JOIN ({TRAINING_SPLIT}) USING (review_id)
)
SELECT prediction_id, review_id, model_name, model_version,
       CASE WHEN ok IS NULL THEN 'not_logged' WHEN NOT ok THEN 'bad_features'
            WHEN g IS NULL THEN 'not_in_table'
            WHEN list_max(g) > 0.05 OR list_min(g) < -0.05 THEN 'skewed' ELSE 'close' END outcome,
       g[1] AS neg_gap, g[2] AS neu_gap, g[3] AS pos_gap, g[4] AS compound_gap
FROM compared
"""

_UPLOAD_CALLS = f"""
SELECT a.review_id, landed_at AS predicted_at, features
FROM accepted a JOIN ({score_texts("accepted", "line_id", "encode(text)")}) s ON s.review_id = line_id
"""

INGEST_SCORE_MONITOR = f"""
WITH accepted AS MATERIALIZED (SELECT * FROM ({CHECKED_UPLOADS}) WHERE reason IS NULL)
SELECT model_name, model_version, {PREDICTED_DATE} AS predicted_date, count(*) AS predictions,
       avg((probability > 0.5)::INTEGER) AS positive_rate, count(label) AS judged,
       avg(((probability > 0.5)::INTEGER = label)::INTEGER) AS accuracy, {MEAN_LOSS} AS loss
FROM ({with_prediction_as_of(_UPLOAD_CALLS, "predicted_at")})
LEFT JOIN (SELECT review_id, nullif(label, -1) AS label FROM ({REVIEW_INGEST})) USING (review_id)
WHERE probability IS NOT NULL
GROUP BY 1, 2, 3
"""

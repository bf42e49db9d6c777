"""DuckDB SQL for the evaluation queries that have exact results."""

# isfinite is required: Parquet min/max statistics exclude NaN, and DuckDB skips a range
# predicate when the statistics suggest it is always true.
IS_PROBABILITY = "(isfinite(probability) AND probability BETWEEN 0 AND 1)"

VALID_PREDICTIONS = f"SELECT DISTINCT * FROM prediction_log WHERE {IS_PROBABILITY}"

JUDGED_PREDICTIONS = f"""
SELECT prediction_id, review_id, model_name, model_version, predicted_at, probability,
       (probability > 0.5)::INTEGER AS predicted_class, label, labelled_at,
       predicted_class = label AS is_correct
FROM ({VALID_PREDICTIONS}) JOIN label_feedback USING (prediction_id)
WHERE label IN (0, 1)
QUALIFY 1 = row_number() OVER (PARTITION BY prediction_id
                               ORDER BY labelled_at DESC, feedback_id DESC)
"""

CONFUSION_MATRIX = f"""
SELECT model_name, model_version, cell // 2 AS label, (cell % 2)::INTEGER AS predicted_class,
       count(*) FILTER (cell = own_cell) AS predictions
FROM (SELECT model_name, model_version, 2 * label + predicted_class AS own_cell,
             unnest(range(4)) AS cell
      FROM ({JUDGED_PREDICTIONS}))
GROUP BY model_name, model_version, cell
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, model_version, class::VARCHAR AS report_row,
           coalesce(avg(is_correct::INTEGER) FILTER (predicted_class = class), 0) AS p,
           coalesce(avg(is_correct::INTEGER) FILTER (label = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (label = class) AS n,
           avg(is_correct::INTEGER) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({JUDGED_PREDICTIONS}))
    GROUP BY model_name, model_version, class
)
SELECT model_name, model_version, report_row,
       p AS precision_value, r AS recall_value, f AS f1_value, n AS support
FROM classes
UNION ALL
SELECT model_name, model_version, 'accuracy', max(accuracy), max(accuracy), max(accuracy),
       sum(n)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_name, model_version, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_name, model_version, 'weighted avg',
       sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY 1, 2
"""

THRESHOLD_SWEEP = f"""
WITH counts AS (
    SELECT model_name, model_version, threshold_pct,
           count(*) FILTER (probability > threshold_pct / 100 AND label = 1) AS tp,
           count(*) FILTER (probability > threshold_pct / 100 AND label = 0) AS fp,
           count(*) FILTER (probability <= threshold_pct / 100 AND label = 1) AS fn,
           count(*) FILTER (probability <= threshold_pct / 100 AND label = 0) AS tn
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM ({JUDGED_PREDICTIONS}))
    GROUP BY 1, 2, 3
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       1 = row_number() OVER (PARTITION BY model_name, model_version
                              ORDER BY tp + tn DESC, abs(threshold_pct - 50), threshold_pct)
           AS is_best
FROM counts
"""

ROC_AUC = f"""
SELECT model_name, model_version,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (SELECT *, (rank() OVER scale + count(*) OVER scale) / 2 AS mid_rank
      FROM ({JUDGED_PREDICTIONS})
      WINDOW scale AS (PARTITION BY model_name, model_version ORDER BY probability))
GROUP BY 1, 2
"""

CALIBRATION_BINS = f"""
SELECT *, sum(predictions * abs(mean_probability - positive_share)) OVER version
          / sum(predictions) OVER version AS calibration_error
FROM (SELECT model_name, model_version,
             len(list_filter(range(1, 10), lambda k: k / 10 <= probability))::INTEGER AS bin_no,
             count(*) AS predictions, avg(probability) AS mean_probability,
             avg(label) AS positive_share
      FROM ({JUDGED_PREDICTIONS})
      GROUP BY 1, 2, 3)
WINDOW version AS (PARTITION BY model_name, model_version)
"""

WORST_ERRORS = f"""
SELECT model_name, model_version,
       row_number() OVER (PARTITION BY model_name, model_version
                          ORDER BY round(abs(label - probability), 9) DESC, prediction_id)::INTEGER
           AS error_rank,
       prediction_id, review_id, probability, label, text
FROM ({JUDGED_PREDICTIONS})
LEFT JOIN (SELECT DISTINCT review_id, try(decode(text)) AS text FROM reviews) USING (review_id)
WHERE NOT is_correct
QUALIFY error_rank <= 20
"""

FILM_SLICE_ACCURACY = f"""
SELECT model_name, film_id, judged, errors, (judged - errors) / judged AS accuracy,
       (all_judged - all_errors) / all_judged AS model_accuracy,
       judged >= 10 AND 20 * (errors * all_judged - all_errors * judged) > judged * all_judged
           AS is_weak
FROM (SELECT model_name, film_id, count(*) AS judged, count(*) FILTER (NOT is_correct) AS errors,
             sum(judged) OVER (PARTITION BY model_name) AS all_judged,
             sum(errors) OVER (PARTITION BY model_name) AS all_errors
      FROM ({JUDGED_PREDICTIONS})
      JOIN (SELECT DISTINCT review_id, film_id FROM reviews) USING (review_id)
      WHERE film_id IS NOT NULL
      GROUP BY model_name, film_id)
"""

"""DuckDB SQL for the registry and scoring queries that have exact results."""

from reelmood.plans.sentiment_sql import SCORED_REVIEWS


def _is_finite_vector(vector: str, width: int) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = {width} AND {finite_count} = {width}, false)"


def _is_valid_layer(layer: int, input_dim: int, units: int) -> str:
    weights = f"layers[{layer}].weights"
    valid_row_count = (
        f"len(list_filter({weights}, lambda line: {_is_finite_vector('line', units)}))"
    )
    return (
        f"len({weights}) = {input_dim} AND {valid_row_count} = {input_dim} "
        f"AND {_is_finite_vector(f'layers[{layer}].bias', units)}"
    )


def _dense_layer(layer: int, inputs: str, lower_bound: str) -> str:
    products = (
        f"list_transform({inputs}, lambda x, i: x * layers[{layer}].weights[i][j])"
    )
    activation = f"greatest(b + list_sum({products}), {lower_bound})"
    return f"list_transform(layers[{layer}].bias, lambda b, j: {activation})"


def with_probability(query: str) -> str:
    """Return SQL that adds ``probability`` by applying each row's ``layers`` to its ``features``."""
    return f"""
    SELECT * EXCLUDE (layers, h1, h2),
           1 / (1 + exp(-{_dense_layer(3, "h2", "'-inf'::DOUBLE")}[1])) AS probability
    FROM (SELECT *, {_dense_layer(2, "h1", "0")} AS h2
          FROM (SELECT *, {_dense_layer(1, "features", "0")} AS h1 FROM ({query})))
    """


MEAN_LOSS = "avg(-ln(abs(1 - label - least(greatest(probability, 1e-7), 1 - 1e-7))))"

VALID_RUNS = f"""
SELECT * FROM model_runs
WHERE len(layers) = 3 AND {_is_valid_layer(1, 4, 16)} AND {_is_valid_layer(2, 16, 16)}
  AND {_is_valid_layer(3, 16, 1)}
"""

VALID_VERSIONS = f"""
SELECT v.model_name, model_version, layers FROM model_versions v JOIN ({VALID_RUNS}) USING (run_id)
"""

CURRENT_STAGES = """
SELECT model_name, stage, arg_max(model_version, change_id) AS model_version
FROM stage_changes GROUP BY model_name, stage
"""

VALID_REQUESTS = (
    f"SELECT DISTINCT * FROM score_requests WHERE {_is_finite_vector('features', 4)}"
)


def with_production_prediction(query: str) -> str:
    """Return SQL that adds the main Production model's ``model_version`` and ``probability``."""
    return with_probability(f"""
    SELECT * FROM (SELECT *, 'review_polarity' AS model_name, 'Production' AS stage FROM ({query}))
    JOIN ({CURRENT_STAGES}) USING (model_name, stage)
    JOIN ({VALID_VERSIONS}) USING (model_name, model_version)
    """)


def version_as_of(model_name: str, stage: str, timestamp: str) -> str:
    """Return a scalar subquery for the model version assigned to a stage as of a timestamp."""
    return f"""(
    SELECT arg_max(c.model_version, change_id) FROM stage_changes c
    WHERE c.model_name = {model_name} AND c.stage = '{stage}' AND changed_at <= {timestamp}
    )"""


REGISTER_MODELS = f"""
SELECT model_name, model_version, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
       (SELECT coalesce(max(model_version), 0) FROM model_versions WHERE model_name = r.model_name)
           + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id),
       run_id, true
FROM ({VALID_RUNS}) r
WHERE run_status = 'FINISHED' AND run_id NOT IN (SELECT run_id FROM model_versions)
"""

_SMOKE_INPUTS = f"""
SELECT *, [0.1, 0.1, 0.1, 0.7]::DOUBLE[] AS features
FROM ({CURRENT_STAGES}) LEFT JOIN ({VALID_VERSIONS}) USING (model_name, model_version)
"""

MODEL_SMOKE_CHECK = f"""
SELECT model_name, stage, model_version, probability, probability IS NOT NULL AS passed
FROM ({with_probability(_SMOKE_INPUTS)})
"""

SCORE_BY_STAGE = f"""
SELECT request_id, model_version, probability, (probability > 0.5)::INTEGER AS predicted_class
FROM ({with_production_prediction(f"SELECT request_id, features FROM ({VALID_REQUESTS})")})
"""

_RESOLVED_REQUESTS = f"""
SELECT request_id, features, v.model_version AS resolved_version,
       CASE WHEN v.model_version IS NULL THEN 'unknown_model'
            WHEN run.layers IS NULL THEN 'broken_model'
            WHEN NOT {_is_finite_vector("features", 4)} THEN 'bad_features' ELSE 'ok' END AS outcome,
       CASE WHEN {_is_finite_vector("features", 4)} THEN run.layers END AS layers
FROM (SELECT DISTINCT * FROM score_requests) r
LEFT JOIN ({CURRENT_STAGES}) s ON s.model_name = r.model_name AND s.stage = r.stage
LEFT JOIN model_versions v
    ON v.model_name = r.model_name AND v.model_version = coalesce(r.model_version, s.model_version)
LEFT JOIN ({VALID_RUNS}) run USING (run_id)
"""

SCORE_BY_SELECTOR = f"""
SELECT * EXCLUDE (features), (probability > 0.5)::INTEGER AS predicted_class
FROM ({with_probability(_RESOLVED_REQUESTS)})
"""


def with_prediction_as_of(query: str, timestamp: str) -> str:
    """Return SQL that adds the main model's name, version and predicted probability.

    Each row is scored with the version that was in Production as of its ``timestamp``.
    """
    return with_probability(f"""
    SELECT *
    FROM (SELECT *, 'review_polarity' AS model_name,
                 {version_as_of("'review_polarity'", "Production", timestamp)} AS model_version
          FROM ({query}))
    LEFT JOIN ({VALID_VERSIONS}) USING (model_name, model_version)
    """)


_DATED_REQUESTS = f"SELECT request_id, features, requested_at FROM ({VALID_REQUESTS})"

SCORE_AS_OF = f"""
SELECT request_id, model_version, probability
FROM ({with_prediction_as_of(_DATED_REQUESTS, "requested_at")})
"""

CLASSIFIED_REVIEWS = with_production_prediction(SCORED_REVIEWS)

_COALITIONS = """
SELECT review_id, members,
       list_transform(features, lambda x, i: if(members >> (i - 1) & 1 = 1, x, mean[i])) AS features
FROM scored, range(16) coalitions(members),
     (SELECT [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS mean
      FROM scored WHERE split = 'train' AND label IN (0, 1))
"""


def _shapley_value(feature_index: int) -> str:
    """Return the SQL aggregate for one feature's Shapley value.

    A given coalition of 0, 1, 2 or 3 other features precedes it in 6, 2, 2 or 6
    of the 24 permutations, respectively.
    """
    coalition_size = f"bit_count(members & ~{1 << feature_index})"
    sign = f"(2 * (members >> {feature_index} & 1) - 1)"
    return f"sum({sign} * [6, 2, 2, 6][{coalition_size} + 1] * w.probability) / 24"


PREDICTION_ATTRIBUTION = f"""
WITH scored AS MATERIALIZED ({SCORED_REVIEWS})
SELECT review_id, model_version, max(w.probability) FILTER (members = 15) AS probability,
       max(w.probability) FILTER (members = 0) AS base_probability,
       {_shapley_value(0)} AS neg_effect, {_shapley_value(1)} AS neu_effect,
       {_shapley_value(2)} AS pos_effect, {_shapley_value(3)} AS compound_effect
FROM ({with_production_prediction(_COALITIONS)}) w
GROUP BY 1, 2
"""

REVIEW_BATCH_SCORE = f"""
SELECT review_id, film_id, split, model_version, probability,
       if(probability > 0.5, 'Positive', 'Negative') AS verdict
FROM ({CLASSIFIED_REVIEWS})
"""


def _version_metrics(examples: str) -> str:
    version_example_pairs = f"""
    SELECT *, unnest((SELECT list({{'features': features, 'label': label}}) FROM ({examples})),
                     max_depth := 2)
    FROM ({VALID_VERSIONS})
    """
    return f"""
    SELECT model_name, model_version, count(label) AS examples, {MEAN_LOSS} AS loss,
           avg(((probability > 0.5)::INTEGER = label)::INTEGER) AS accuracy
    FROM ({VALID_VERSIONS})
    LEFT JOIN ({with_probability(version_example_pairs)}) USING (model_name, model_version)
    GROUP BY model_name, model_version
    """


EVALUATE_VERSIONS = _version_metrics(f"{VALID_REQUESTS} AND label IN (0, 1)")

_STAGED_REQUESTS = f"""
SELECT *
FROM (SELECT * EXCLUDE (stage, model_version) FROM ({VALID_REQUESTS}))
JOIN ({CURRENT_STAGES}) USING (model_name)
JOIN ({VALID_VERSIONS}) USING (model_name, model_version)
"""

SHADOW_COMPARISON = f"""
WITH answers AS (
    SELECT *, (probability > 0.5)::INTEGER AS guess FROM ({with_probability(_STAGED_REQUESTS)})
)
SELECT p.model_name, p.model_version AS production_version, s.model_version AS staging_version,
       date_trunc('week', make_timestamp(epoch_us(p.requested_at)))::DATE AS week_start,
       count(*) AS requests, avg(abs(s.probability - p.probability)) AS mean_shift,
       count(*) FILTER (s.guess <> p.guess) AS flipped,
       count(*) FILTER (s.guess = p.label AND p.guess <> p.label) AS fixed,
       count(*) FILTER (p.guess = p.label AND s.guess <> p.label) AS broken,
       (fixed - broken) / sqrt(nullif(fixed + broken, 0)) AS z_score
FROM answers p JOIN answers s USING (request_id)
WHERE p.stage = 'Production' AND s.stage = 'Staging'
GROUP BY 1, 2, 3, 4
"""

PROMOTE_MODEL = f"""
WITH tests AS (SELECT * FROM ({SCORED_REVIEWS}) WHERE split = 'test' AND label IN (0, 1)),
staged AS (
    SELECT * FROM ({CURRENT_STAGES})
    LEFT JOIN ({_version_metrics("FROM tests")}) USING (model_name, model_version)
)
SELECT model_name, champion.model_version AS champion_version,
       challenger.model_version AS challenger_version, (SELECT count(*) FROM tests) AS test_rows,
       champion.loss AS champion_loss, challenger.loss AS challenger_loss,
       coalesce(champion.loss - challenger.loss > 1e-9, challenger.loss IS NOT NULL) AS promoted,
       if(promoted, challenger_version, champion_version) AS production_version
FROM (FROM staged WHERE stage = 'Staging') challenger
LEFT JOIN (FROM staged WHERE stage = 'Production') champion USING (model_name)
"""

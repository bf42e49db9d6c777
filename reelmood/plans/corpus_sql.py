"""DuckDB reference SQL for the corpus queries, run against views named after the input tables."""

READABLE_REVIEWS = """
SELECT DISTINCT review_id, film_id, split, coalesce(try(decode(text)), '') AS text, label, posted_at
FROM reviews
WHERE reviews.text IS NULL OR try(decode(reviews.text)) IS NOT NULL
"""

SCAN_REVIEWS = (
    f"SELECT review_id, text, label FROM ({READABLE_REVIEWS}) WHERE split = 'train'"
)

TAKE_REVIEWS = f"{SCAN_REVIEWS} ORDER BY review_id LIMIT 100"

REVIEW_PREVIEW = """
SELECT row_number() OVER (ORDER BY review_id)::INTEGER AS ordinal,
       review_id,
       coalesce(left(hex(text), 100), '') AS head_hex,
       CASE WHEN label = 0 THEN 'Negative' WHEN label <> 0 THEN 'Positive' END AS label_name
FROM (SELECT DISTINCT review_id, text, label FROM reviews WHERE split = 'train')
QUALIFY ordinal <= 11
"""

CORPUS_AUDIT = """
SELECT split,
       count(*) AS row_count,
       count(DISTINCT review_id) AS review_count,
       count(DISTINCT review_id) FILTER (text IS NULL) AS null_texts,
       count(DISTINCT review_id) FILTER (octet_length(text) = 0) AS empty_texts,
       count(DISTINCT review_id) FILTER (text IS NOT NULL AND try(decode(text)) IS NULL)
           AS invalid_texts,
       count(DISTINCT review_id) FILTER (label = 1) AS positives,
       count(DISTINCT review_id) FILTER (label = 0) AS negatives,
       count(DISTINCT review_id) FILTER (label IS NULL OR label = -1) AS unlabelled,
       count(DISTINCT review_id) FILTER (label NOT IN (-1, 0, 1)) AS bad_labels
FROM reviews
GROUP BY split
"""

CHECKED_UPLOADS = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS doc FROM review_uploads
), fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.review_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.review_id' AS BIGINT) END AS review_id,
           CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text,
           CASE WHEN json_type(doc, '$.split') = 'VARCHAR' THEN doc ->> '$.split' END AS split,
           CASE WHEN json_type(doc, '$.label') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.label' AS BIGINT) END AS label
    FROM parsed
)
SELECT *,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN review_id IS NULL THEN 'bad_id'
            WHEN text IS NULL THEN 'bad_text'
            WHEN split IS NULL OR split NOT IN ('train', 'test', 'unsupervised') THEN 'bad_split'
            WHEN label IS NULL OR label NOT IN (-1, 0, 1) THEN 'bad_label' END AS reason
FROM fields
"""

REVIEW_INGEST = f"""
SELECT review_id, split, text, label, line_id
FROM ({CHECKED_UPLOADS})
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)
"""

UPLOAD_AUDIT = f"""
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN line_id IN (SELECT line_id FROM ({REVIEW_INGEST})) THEN 'loaded'
            ELSE 'superseded' END AS outcome,
       count(*) AS line_count,
       count(DISTINCT file_path) AS file_count,
       min(line_id) AS first_line_id
FROM ({CHECKED_UPLOADS})
GROUP BY 1, 2
"""

"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

They use brute-force, all-pairs comparison on unhashed words, so they only suit small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"


def _words(text_expr: str) -> str:
    return f"""
    SELECT doc_id, len(found) AS n_words, unnest(found) AS word, unnest(range(len(found))) AS place
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD}) AS found FROM documents)
    """


SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE
words AS ({_words(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")}),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

RULE_VERDICTS = rf"""
WITH words AS ({_words("text")}),
windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER onward, lead(word, 2) OVER onward] AS content
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place + 2 < n_words
),
repeated AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 3))
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
),
texts AS (
    SELECT doc_id, lang, coalesce(text, '') AS body,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
counts AS (
    SELECT doc_id, lang, body,
           len(regexp_extract_all(body, {_WORD})) AS n_words,
           length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM repeated WHERE doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
),
measured AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           unnest(list_max([
               (n_symbols / n_words / 0.1, 'symbols'),
               (n_capitals / word_chars / 0.3, 'capitals'),
               ((1 - n_letters / word_chars) / 0.25, 'non_letters'),
               (n_dup_lines / n_lines / 0.6, 'duplicate_lines'),
               (n_repeat_words / n_words / 0.5, 'repeated_words'),
               (word_chars / n_words / 14, 'long_words'),
               (n_words / word_chars / 0.4, 'short_words')
           ])::STRUCT(severity DOUBLE, rule VARCHAR))
    FROM counts
),
examples AS (
    SELECT lang, severity, max(quality) = 1 AS is_good
    FROM measured JOIN labels USING (doc_id)
    WHERE NOT base_failed AND quality IN (0, 1)
    GROUP BY lang, body, severity
),
trials AS (
    SELECT lang, step, pow(2, step / 4) AS scale,
           count(*) FILTER (is_good) AS good,
           count(*) FILTER (is_good AND severity > pow(2, step / 4)) AS good_rejected,
           count(*) FILTER (NOT is_good AND severity > pow(2, step / 4)) AS bad_rejected
    FROM (SELECT *, unnest(range(-8, 13)) AS step FROM examples)
    GROUP BY lang, step
),
cutoffs AS (
    SELECT lang, scale
    FROM trials
    WHERE list_sum([
              exp(lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1)
                  + k * ln(0.05) + (good - k) * ln(0.95))
              FOR k IN range(good_rejected + 1)
          ]) <= 0.05 / (SELECT count(DISTINCT [lang]) FROM examples)
    QUALIFY row_number() OVER (
        PARTITION BY lang ORDER BY good_rejected - bad_rejected, abs(step), step DESC
    ) = 1
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       (base_failed OR severity > scale) IS NOT TRUE AS kept,
       CASE WHEN base_failed THEN 'base' WHEN severity > scale THEN rule END AS rejected_by
FROM measured LEFT JOIN cutoffs ON measured.lang IS NOT DISTINCT FROM cutoffs.lang
"""

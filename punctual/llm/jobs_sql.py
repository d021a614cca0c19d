"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT source, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line FROM documents
), widespread AS (
    SELECT coalesce(list(line), []) AS boilerplate
    FROM (SELECT line FROM (SELECT DISTINCT * FROM lines WHERE line <> '') GROUP BY line HAVING count(*) >= 10)
), cleared AS (
    SELECT doc_id, string_split(text, chr(10)) AS whole,
           [line FOR line IN string_split(text, chr(10))
            IF NOT list_contains(boilerplate, trim(line, ' ' || chr(9) || chr(13)))] AS staying
    FROM documents, widespread
)
SELECT doc_id, CASE WHEN whole IS NOT NULL THEN coalesce(array_to_string(staying, chr(10)), '') END AS text,
       coalesce(len(whole) - len(staying), 0) AS n_lines_removed
FROM cleared
"""

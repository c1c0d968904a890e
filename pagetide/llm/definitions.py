"""DuckDB statements that define what some plans return, for checking them on small data."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
            FOR i IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS overlap
    FROM shingles ours JOIN shingles theirs USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM common JOIN sizes ours ON ours.doc_id = a JOIN sizes theirs ON theirs.doc_id = b
    WHERE 100 * overlap >= 75 * (ours.size + theirs.size - overlap)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

# The counts of the base patterns only. DuckDB doesn't tell where a match lies.
SECRET_COUNTS_SQL = r"""
SELECT
    doc_id,
    len([
        value
        FOR value IN regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)',
            2
        )
        IF length(value) >= 8
    ]) AS n_assign,
    len([key FOR key IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(key) >= 16])
        AS n_access,
    len([run FOR run IN regexp_extract_all(text, '[0-9a-f]+') IF length(run) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

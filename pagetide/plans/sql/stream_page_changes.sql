WITH writes AS (
    SELECT NULL::BIGINT AS seq, page_id, page_title FROM page_table
    UNION
    SELECT seq, page_id, page_title FROM page_creations WHERE page_id IS NOT NULL
)
SELECT
    seq,
    page_id,
    if(row_number() OVER in_order = 1, 'inserted', 'updated') AS outcome,
    lag(page_title) OVER in_order AS old_title,
    page_title AS new_title
FROM writes
WINDOW in_order AS (PARTITION BY page_id ORDER BY seq NULLS FIRST)
QUALIFY seq IS NOT NULL AND (outcome = 'inserted' OR old_title IS DISTINCT FROM new_title)

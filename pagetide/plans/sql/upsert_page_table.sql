WITH held AS (SELECT page_id, page_title FROM page_table),
written AS (
    SELECT page_id, page_title
    FROM page_creations
    WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY seq DESC) = 1
),
changed AS (SELECT * FROM written EXCEPT SELECT * FROM held)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN held USING (page_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN held USING (page_id)
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (page_id)

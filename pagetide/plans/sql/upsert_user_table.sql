WITH held AS (SELECT user_id, page_id, page_title FROM user_table),
written AS (
    SELECT user_id, page_id, page_title
    FROM page_creations
    WHERE user_id IS NOT NULL AND page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY seq DESC) = 1
),
changed AS (SELECT * FROM written EXCEPT SELECT * FROM held)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN held USING (user_id, page_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN held USING (user_id, page_id)
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (user_id, page_id)

WITH held AS (SELECT rev_timestamp, page_id, domain, user_is_bot FROM page_time_table),
written AS (
    SELECT rev_timestamp, page_id, domain, user_is_bot
    FROM page_creations
    WHERE rev_timestamp IS NOT NULL AND page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rev_timestamp, page_id ORDER BY seq DESC) = 1
),
changed AS (SELECT * FROM written EXCEPT SELECT * FROM held)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN held USING (rev_timestamp, page_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN held USING (rev_timestamp, page_id)
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (rev_timestamp, page_id)

WITH held AS (SELECT rev_timestamp, user_id, user_text, page_id, page_title FROM user_time_table),
written AS (
    SELECT rev_timestamp, user_id, user_text, page_id, page_title
    FROM page_creations
    WHERE rev_timestamp IS NOT NULL AND user_id IS NOT NULL AND user_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rev_timestamp, user_id, user_text ORDER BY seq DESC) = 1
),
changed AS (SELECT * FROM written EXCEPT SELECT * FROM held)
SELECT *, 'inserted' AS outcome
FROM changed ANTI JOIN held USING (rev_timestamp, user_id, user_text)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN held USING (rev_timestamp, user_id, user_text)
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (rev_timestamp, user_id, user_text)

WITH erased AS (SELECT DISTINCT user_id FROM read_requests WHERE user_id IS NOT NULL),
held AS (
    SELECT 'user_table' AS holder, user_id FROM user_table
    UNION ALL SELECT 'user_time_table', user_id FROM user_time_table
    UNION ALL SELECT 'page_creations', user_id FROM page_creations
),
still_held AS (
    SELECT * FROM held ANTI JOIN erased USING (user_id)
    UNION ALL SELECT 'page_creations', NULL FROM page_creations SEMI JOIN erased USING (user_id)
),
counts AS (
    SELECT holder, user_id, count(*) AS count_before FROM held GROUP BY ALL
    UNION ALL BY NAME
    SELECT holder, user_id, count(*) AS count_after FROM still_held GROUP BY ALL
    UNION ALL BY NAME (
        WITH {{stored_rows}},
        {{report_entries}}
        SELECT report AS holder, start_hour, user_id, created_pages AS count_before
        FROM entries WHERE report = 'user_stats'
    )
    UNION ALL BY NAME (
        WITH page_rows AS (SELECT * FROM page_time_table),
        user_rows AS (SELECT * FROM user_time_table ANTI JOIN erased USING (user_id)),
        {{report_entries}}
        SELECT report AS holder, start_hour, user_id, created_pages AS count_after
        FROM entries WHERE report = 'user_stats'
    )
)
SELECT holder, start_hour, user_id, max(count_before) AS count_before, max(count_after) AS count_after
FROM counts
GROUP BY ALL

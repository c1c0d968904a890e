WITH dated AS (
    SELECT 'page_time_table' AS table_name, *, rev_timestamp AS dated_at FROM page_time_table
    UNION ALL BY NAME
    SELECT 'user_time_table' AS table_name, *, rev_timestamp AS dated_at FROM user_time_table
    UNION ALL BY NAME
    SELECT 'domain_table' AS table_name, *, (
        SELECT max(rev_timestamp) FROM page_time_table
        WHERE domain = own.domain AND page_id = own.page_id
    ) AS dated_at
    FROM domain_table own
    UNION ALL BY NAME
    SELECT 'page_table' AS table_name, *, greatest(
        (SELECT max(rev_timestamp) FROM page_time_table WHERE page_id = own.page_id),
        (SELECT max(rev_timestamp) FROM user_time_table WHERE page_id = own.page_id)
    ) AS dated_at
    FROM page_table own
    UNION ALL BY NAME
    SELECT 'user_table' AS table_name, *, coalesce(
        (
            SELECT max(rev_timestamp) FROM user_time_table
            WHERE user_id = own.user_id AND page_id = own.page_id
        ),
        (SELECT max(rev_timestamp) FROM page_time_table WHERE page_id = own.page_id)
    ) AS dated_at
    FROM user_table own
)
SELECT DISTINCT
    table_name, domain, user_id, user_text, page_id, rev_timestamp, page_title, user_is_bot,
    dated_at, if(dated_at < TIMESTAMP '2025-03-06', 'cold', 'store') AS held_in
FROM dated

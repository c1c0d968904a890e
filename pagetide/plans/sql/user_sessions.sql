WITH marked AS (
    SELECT *, rev_timestamp - lag(rev_timestamp) OVER in_order <= INTERVAL 30 MINUTE AS goes_on
    FROM user_time_table
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rev_timestamp)
),
numbered AS (
    SELECT *, (count(*) FILTER (goes_on IS NOT TRUE) OVER in_order)::INT AS session_number
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rev_timestamp)
)
SELECT
    user_id,
    session_number,
    min(rev_timestamp) AS session_start,
    max(rev_timestamp) AS session_end,
    count(page_id) AS created_pages
FROM numbered
GROUP BY ALL

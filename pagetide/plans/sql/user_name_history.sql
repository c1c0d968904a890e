WITH marked AS (
    SELECT *, user_text IS DISTINCT FROM lag(user_text) OVER in_order AS opens
    FROM user_time_table
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rev_timestamp, user_text)
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER in_order)::INT AS period_number
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rev_timestamp, user_text)
)
SELECT
    user_id,
    period_number,
    user_text,
    min(rev_timestamp) AS valid_from,
    lead(min(rev_timestamp)) OVER (PARTITION BY user_id ORDER BY period_number) AS valid_to,
    count(*) AS row_count
FROM numbered
GROUP BY user_id, period_number, user_text

WITH counts AS (
    SELECT
        rev_timestamp::DATE AS rev_date,
        user_id,
        max(user_text) AS user_name,
        count(*) AS created_pages
    FROM user_time_table
    ANTI JOIN (SELECT * FROM page_time_table WHERE user_is_bot) USING (rev_timestamp, page_id)
    WHERE page_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    rev_date,
    row_number() OVER (PARTITION BY rev_date ORDER BY created_pages DESC, user_id)::INT AS place,
    user_id,
    user_name,
    created_pages
FROM counts
QUALIFY place <= 20

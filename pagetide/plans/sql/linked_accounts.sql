WITH RECURSIVE holdings AS (SELECT DISTINCT user_id, user_text FROM user_time_table),
reach AS (
    SELECT DISTINCT user_id, user_id AS reached FROM holdings
    UNION
    SELECT reach.user_id, other.user_id
    FROM reach
    JOIN holdings AS own ON own.user_id = reach.reached
    JOIN holdings AS other ON other.user_text = own.user_text
),
members AS (SELECT user_id, min(reached) AS group_id FROM reach GROUP BY ALL),
totals AS (
    SELECT
        group_id,
        count(DISTINCT user_id) AS group_accounts,
        count(DISTINCT user_text) AS group_names,
        count(page_id) AS group_pages
    FROM user_time_table JOIN members USING (user_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_id)

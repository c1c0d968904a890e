WITH {{pages}},
bursts AS (
    SELECT *, count(*) OVER next_minute AS burst
    FROM pages
    WHERE user_id IS NOT NULL AND rev_timestamp IS NOT NULL
    WINDOW next_minute AS (
        PARTITION BY user_id ORDER BY epoch_us(rev_timestamp)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    )
)
SELECT
    user_id,
    max(burst) AS peak_pages,
    first(rev_timestamp ORDER BY burst DESC, rev_timestamp) AS peak_start,
    count(*) AS created_pages
FROM bursts
GROUP BY ALL
HAVING peak_pages >= 5 AND NOT bool_or(user_is_bot IS TRUE)

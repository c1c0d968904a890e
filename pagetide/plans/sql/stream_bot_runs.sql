WITH creations AS (
    SELECT DISTINCT user_id, domain, page_id, rev_timestamp
    FROM page_creations
    WHERE user_is_bot AND user_id IS NOT NULL AND domain IS NOT NULL
        AND page_id IS NOT NULL AND rev_timestamp IS NOT NULL
),
marked AS (
    SELECT *, rev_timestamp - lag(rev_timestamp) OVER in_order <= INTERVAL 5 MINUTE AS goes_on
    FROM creations
    WINDOW in_order AS (PARTITION BY user_id, domain ORDER BY rev_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER in_order AS run
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id, domain ORDER BY rev_timestamp)
)
SELECT
    user_id,
    domain,
    min(rev_timestamp) AS run_start,
    max(rev_timestamp) AS run_end,
    count(*) AS created_pages
FROM numbered
GROUP BY user_id, domain, run

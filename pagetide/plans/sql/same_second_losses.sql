WITH {{pages}},
marked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, user_text, rev_timestamp) AS burst
    FROM pages
    WHERE user_id IS NOT NULL AND user_text IS NOT NULL AND rev_timestamp IS NOT NULL
)
SELECT
    user_id,
    count(*) AS created_pages,
    count(DISTINCT (rev_timestamp, user_text)) AS kept_pages,
    created_pages - kept_pages AS lost_pages,
    max(burst) AS largest_burst
FROM marked
GROUP BY user_id
HAVING lost_pages > 0

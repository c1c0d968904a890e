SELECT
    date_trunc('hour', rev_timestamp) - to_hours(range) AS start_hour,
    start_hour + INTERVAL 6 HOUR AS end_hour,
    domain,
    count(DISTINCT (page_id, rev_timestamp)) AS created_pages
FROM page_creations, range(6)
WHERE user_is_bot AND domain IS NOT NULL AND page_id IS NOT NULL AND rev_timestamp IS NOT NULL
GROUP BY ALL

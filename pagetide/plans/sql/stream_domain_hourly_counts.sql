WITH {{log_messages}},
{{events}}
SELECT
    date_trunc('hour', rev_timestamp) AS start_hour,
    start_hour + INTERVAL 1 HOUR AS end_hour,
    domain,
    count(DISTINCT (page_id, rev_timestamp)) AS created_pages
FROM events
WHERE domain IS NOT NULL AND page_id IS NOT NULL AND rev_timestamp IS NOT NULL
GROUP BY ALL

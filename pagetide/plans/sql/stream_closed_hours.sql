WITH kept AS (
    SELECT
        *,
        date_trunc('hour', rev_timestamp) AS start_hour,
        start_hour + INTERVAL 2 HOUR AS closed_at
    FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND rev_timestamp IS NOT NULL
)
SELECT start_hour, closed_at, domain, count(DISTINCT (page_id, rev_timestamp)) AS created_pages
FROM kept
WHERE arrived_at < closed_at AND closed_at <= (SELECT max(arrived_at) FROM kept)
GROUP BY ALL

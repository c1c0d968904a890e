WITH {{good_runs}},
entries AS (
    SELECT date_trunc('hour', rev_timestamp) AS start_hour, min(arrived_at) AS arrived_at
    FROM page_creations
    WHERE rev_timestamp IS NOT NULL AND page_id IS NOT NULL
    GROUP BY rev_timestamp, page_id
)
SELECT
    start_hour,
    count(*) AS created_pages,
    started_at AS reported_at,
    count(*) FILTER (started_at IS NULL OR arrived_at > started_at) AS missed_pages
FROM entries LEFT JOIN good_runs ON end_hour = start_hour + INTERVAL 1 HOUR
GROUP BY start_hour, started_at

WITH counts AS (
    SELECT
        date_trunc('hour', rev_timestamp) - to_hours(range) AS start_hour,
        user_id,
        count(DISTINCT (domain, page_id, rev_timestamp)) AS created_pages
    FROM page_creations, range(6)
    WHERE user_id IS NOT NULL AND domain IS NOT NULL
        AND page_id IS NOT NULL AND rev_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    start_hour,
    start_hour + INTERVAL 6 HOUR AS end_hour,
    row_number() OVER (PARTITION BY start_hour ORDER BY created_pages DESC, user_id)::INT AS place,
    user_id,
    created_pages
FROM counts
QUALIFY place <= 20

WITH marked AS (
    SELECT seq, arrived_at, meta.id AS id, min(seq) OVER (PARTITION BY meta.id) AS first_seq
    FROM page_creations
)
SELECT
    date_trunc('hour', arrived_at) AS arrival_hour,
    count(*) AS row_count,
    count(*) - count(DISTINCT seq) AS replayed_rows,
    count(DISTINCT seq) FILTER (id IS NOT NULL AND seq > first_seq) AS redeliveries,
    count(DISTINCT seq) FILTER (id IS NULL) AS without_id,
    count(DISTINCT seq) FILTER (id IS NOT NULL AND seq = first_seq) AS first_deliveries
FROM marked
GROUP BY ALL

WITH silences AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS last_arrival, arrived_at AS next_arrival
    FROM page_creations
    QUALIFY next_arrival > last_arrival + INTERVAL 30 MINUTES
),
creations AS (
    SELECT domain, page_id, rev_timestamp, min(arrived_at) AS first_arrival
    FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL
    GROUP BY ALL
)
SELECT last_arrival, next_arrival, count(DISTINCT (domain, page_id)) AS delayed_pages
FROM silences
JOIN creations
    ON rev_timestamp > last_arrival
    AND rev_timestamp <= next_arrival - INTERVAL 10 MINUTES
    AND first_arrival >= next_arrival
GROUP BY ALL

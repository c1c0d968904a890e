WITH keyed AS (
    SELECT * FROM page_creations
    WHERE page_id IS NOT NULL AND rev_timestamp < TIMESTAMP '2025-03-07 15:00:00'
),
states AS (
    SELECT 'old' AS state, rev_timestamp, domain
    FROM keyed
    WHERE arrived_at < TIMESTAMP '2025-03-07 15:00:00'
    QUALIFY row_number() OVER (PARTITION BY rev_timestamp, page_id ORDER BY seq DESC) = 1
    UNION ALL
    SELECT 'new', rev_timestamp, domain
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY rev_timestamp, page_id ORDER BY seq DESC) = 1
)
SELECT
    date_trunc('hour', rev_timestamp) AS start_hour,
    domain,
    (count(*) FILTER (state = 'old'))::INT AS old_pages,
    (count(*) FILTER (state = 'new'))::INT AS new_pages
FROM states
GROUP BY ALL
HAVING old_pages <> new_pages

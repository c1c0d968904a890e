WITH sightings AS (
    SELECT domain, page_id, true AS is_stored FROM domain_table
    UNION ALL
    SELECT domain, page_id, false
    FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL
)
SELECT
    domain,
    count(DISTINCT page_id) AS page_count,
    page_count - count(DISTINCT page_id) FILTER (is_stored) AS new_pages,
    NOT bool_or(is_stored) AS is_new
FROM sightings
GROUP BY domain

WITH {{pages}},
grouped AS (
    SELECT
        domain,
        page_namespace,
        count(*) AS created_pages,
        count(*) FILTER (page_is_redirect) AS redirect_pages,
        list(rev_len ORDER BY rev_len)
            FILTER (page_is_redirect IS NOT TRUE AND rev_len IS NOT NULL) AS sizes
    FROM pages
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sizes),
    list_sum(sizes)::BIGINT AS total_bytes,
    sizes[(len(sizes) + 1) // 2] AS median_bytes,
    sizes[(9 * len(sizes) + 9) // 10] AS p90_bytes
FROM grouped

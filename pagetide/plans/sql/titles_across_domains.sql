WITH {{pages}}
SELECT
    page_title,
    count(DISTINCT domain)::INT AS domain_count,
    count(*) AS created_pages,
    min(rev_timestamp) AS first_at,
    max(rev_timestamp) AS last_at,
    first(domain ORDER BY rev_timestamp, domain) AS first_domain
FROM pages
WHERE page_namespace = 0 AND rev_timestamp IS NOT NULL AND page_title <> ''
GROUP BY ALL
HAVING domain_count > 1

WITH {{pages}},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, domain) AS pages_in_domain
    FROM pages
    WHERE user_id IS NOT NULL AND rev_timestamp IS NOT NULL
)
SELECT
    user_id,
    last(user_text ORDER BY rev_timestamp, seq) FILTER (user_text IS NOT NULL) AS latest_name,
    count(*) AS created_pages,
    count(DISTINCT domain)::INT AS domain_count,
    count(DISTINCT rev_timestamp::DATE)::INT AS active_days,
    min(rev_timestamp) AS first_at,
    max(rev_timestamp) AS last_at,
    bool_or(user_is_bot IS TRUE) AS ever_bot,
    first(domain ORDER BY pages_in_domain DESC, domain) AS main_domain
FROM kept
GROUP BY ALL

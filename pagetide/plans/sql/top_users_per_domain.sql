WITH {{pages}},
counts AS (
    SELECT
        domain,
        user_id,
        count(*) AS created_pages,
        count(*) / sum(count(*)) OVER (PARTITION BY domain) AS domain_share
    FROM pages
    GROUP BY domain, user_id
)
SELECT
    domain,
    row_number() OVER (PARTITION BY domain ORDER BY created_pages DESC, user_id)::INT AS place,
    user_id,
    created_pages,
    domain_share
FROM counts
WHERE user_id IS NOT NULL
QUALIFY place <= 20

WITH {{pages}}
SELECT
    ['day_domain', 'day', 'domain', 'total'][grouping(rev_date, domain) + 1] AS grain,
    rev_date,
    domain,
    count(*) AS created_pages,
    count(*) FILTER (user_is_bot) AS bot_pages,
    count(*) FILTER (user_is_bot IS NOT TRUE AND user_id IS NULL) AS anonymous_pages,
    count(*) FILTER (user_is_bot IS NOT TRUE AND user_id IS NOT NULL) AS registered_pages,
    count(DISTINCT user_id) AS user_count,
    bot_pages / created_pages AS bot_share
FROM (SELECT *, rev_timestamp::DATE AS rev_date FROM pages WHERE rev_timestamp IS NOT NULL)
GROUP BY CUBE (rev_date, domain)
HAVING count(*) > 0

WITH {{pages}},
listed AS (SELECT *, list_distinct(performer.user_groups) AS names FROM pages),
memberships AS (SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS user_group FROM listed)
SELECT
    domain,
    user_group,
    count(*) AS created_pages,
    count(*) FILTER (user_is_bot) AS bot_pages,
    count(DISTINCT user_id) AS user_count
FROM memberships
GROUP BY ALL

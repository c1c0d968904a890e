WITH pages AS (
    SELECT *
    FROM (SELECT * FROM page_time_table UNION ALL BY NAME SELECT * FROM domain_table)
    WHERE domain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY rev_timestamp DESC NULLS LAST) = 1
),
sole_at_moment AS (
    SELECT * FROM user_time_table QUALIFY count(*) OVER (PARTITION BY rev_timestamp, page_id) = 1
),
sole_creators AS (SELECT * FROM user_table QUALIFY count(*) OVER (PARTITION BY page_id) = 1),
matched AS (
    SELECT
        pages.*,
        CASE
            WHEN timed.user_id IS NOT NULL THEN (timed.user_id, timed.page_title, 'time')
            WHEN count(*) OVER (PARTITION BY page_id) = 1
                THEN (sole_creators.user_id, page_table.page_title, 'id')
            ELSE (NULL, NULL, 'none')
        END AS found
    FROM pages
    LEFT JOIN sole_at_moment timed USING (rev_timestamp, page_id)
    LEFT JOIN sole_creators USING (page_id)
    LEFT JOIN page_table USING (page_id)
)
SELECT
    domain, page_id, rev_timestamp, user_is_bot,
    found[1] AS user_id, found[2] AS page_title, found[3] AS matched_by
FROM matched

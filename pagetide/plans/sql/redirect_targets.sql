WITH RECURSIVE {{pages}},
named AS (SELECT domain, page_title, max(page_id) AS page_id FROM pages GROUP BY ALL),
links AS (
    SELECT pages.domain, pages.page_id, named.page_id AS target
    FROM pages LEFT JOIN named
        ON named.domain = pages.domain
        AND named.page_title = regexp_extract_all(comment, '(?s)\[\[(.*?)\]\]', 1)[1]
    WHERE page_is_redirect
),
-- Walk backwards from the pages at which a path can end. What is never reached is in a loop.
ends AS (
    SELECT domain, page_id, 'resolved' AS status, page_id AS final_page_id, 0 AS hops
    FROM pages
    WHERE page_is_redirect IS NOT TRUE
    UNION ALL
    SELECT domain, page_id, 'broken', NULL, NULL FROM links WHERE target IS NULL
),
paths AS (
    SELECT * FROM ends
    UNION ALL
    SELECT links.domain, links.page_id, status, final_page_id, hops + 1
    FROM links JOIN paths ON paths.domain = links.domain AND paths.page_id = links.target
)
SELECT domain, page_id, coalesce(status, 'loop') AS status, final_page_id, hops
FROM links LEFT JOIN paths USING (domain, page_id)

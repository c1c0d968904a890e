SELECT
    page_id,
    count(*)::INT AS domain_count,
    list(domain ORDER BY domain) AS domains,
    page_title AS served_title
FROM (SELECT DISTINCT * FROM domain_table) LEFT JOIN page_table USING (page_id)
GROUP BY ALL
HAVING count(*) > 1

SELECT
    'page_time_table' AS found_in,
    'domain_table' AS missing_from,
    domain,
    NULL::BIGINT AS user_id,
    page_id
FROM page_time_table ANTI JOIN domain_table USING (domain, page_id)
WHERE domain IS NOT NULL
UNION
SELECT 'user_time_table', 'user_table', NULL, user_id, page_id
FROM user_time_table ANTI JOIN user_table USING (user_id, page_id)
WHERE page_id IS NOT NULL
UNION
SELECT 'domain_table', 'page_table', domain, NULL, page_id
FROM domain_table ANTI JOIN page_table USING (page_id)
UNION
SELECT 'user_table', 'page_table', NULL, user_id, page_id
FROM user_table ANTI JOIN page_table USING (page_id)

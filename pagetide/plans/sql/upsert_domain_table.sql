SELECT DISTINCT domain, page_id, 'unchanged' AS outcome FROM domain_table
UNION ALL
SELECT DISTINCT domain, page_id, 'inserted'
FROM page_creations ANTI JOIN domain_table USING (domain, page_id)
WHERE domain IS NOT NULL AND page_id IS NOT NULL

SELECT
    request_id,
    domain,
    (SELECT count(*) FROM domain_table WHERE domain_table.domain = asked.domain) AS page_count
FROM read_requests AS asked
WHERE endpoint = 'get_articles_number_for_domain'

WITH writes AS (SELECT * FROM page_creations WHERE page_id IS NOT NULL),
answering(endpoint, parameter, item, seq, arrived_at, rev_timestamp, page_title) AS (
    SELECT 'get_domains', '', domain, seq, arrived_at, rev_timestamp, NULL FROM writes
    UNION ALL
    SELECT 'get_articles_number_for_domain', domain, page_id, seq, arrived_at, rev_timestamp, NULL
    FROM writes
    UNION ALL
    SELECT 'get_pages_created_by_user', user_id, page_id, seq, arrived_at, rev_timestamp, NULL
    FROM writes
    UNION ALL
    SELECT 'get_page_by_id', page_id, page_id, seq, arrived_at, rev_timestamp, page_title
    FROM writes
),
lookups AS (
    SELECT
        request_id,
        endpoint,
        requested_at,
        MAP {
            'get_domains': '',
            'get_articles_number_for_domain': domain,
            'get_pages_created_by_user': user_id::VARCHAR,
            'get_page_by_id': page_id::VARCHAR
        } AS parameters,
        parameters[endpoint] AS parameter
    FROM read_requests
    WHERE map_contains(parameters, endpoint)
)
SELECT
    request_id,
    endpoint,
    count(DISTINCT item) FILTER (arrived_at <= requested_at) AS seen_items,
    count(DISTINCT item) FILTER (arrived_at <= requested_at OR rev_timestamp <= requested_at)
        - seen_items AS pending_items,
    arg_max_null(page_title, seq) FILTER (arrived_at <= requested_at) AS seen_title
FROM lookups LEFT JOIN answering USING (endpoint, parameter)
GROUP BY request_id, endpoint

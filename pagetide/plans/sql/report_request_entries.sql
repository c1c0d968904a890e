WITH {{requested_entries}}
SELECT
    request_id, endpoint, start_hour, end_hour, status, domain, user_id, created_pages, user_name,
    if(request_id = min(request_id) OVER (PARTITION BY report, start_hour), page_titles, NULL)
        AS page_titles
FROM requested_entries

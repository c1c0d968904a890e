WITH {{requested_entries}}
SELECT
    request_id,
    endpoint,
    count(DISTINCT start_hour) FILTER (status = 'served') AS reports_served,
    count(*) FILTER (status = 'empty') AS reports_empty,
    count(*) FILTER (status = 'not_run') AS reports_not_run,
    coalesce(
        list(
            struct_pack(start_hour, domain, user_id, user_name, created_pages)
            ORDER BY start_hour, domain NULLS FIRST, user_id
        ) FILTER (status = 'served'),
        []
    ) AS entries
FROM requested_entries
GROUP BY request_id, endpoint

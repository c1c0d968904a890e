{{stored_rows}},
{{report_entries}},
{{good_runs}},
-- The reports that each endpoint returns, by how many hours before the request's hour they start.
endpoint_reports(endpoint, report, hours, back) AS (
    SELECT 'created_pages_statistics', 'domain_stats', 1, range FROM range(2, 8)
    UNION ALL VALUES
        ('bots_statistics', 'domain_bot_stats', 6, 7), ('top_users_statistics', 'user_stats', 6, 7)
),
requested AS (
    SELECT
        request_id,
        endpoint,
        report,
        date_trunc('hour', requested_at) - to_hours(back) AS start_hour,
        start_hour + to_hours(hours) AS end_hour
    FROM read_requests JOIN endpoint_reports USING (endpoint)
),
requested_entries AS (
    SELECT
        *,
        CASE
            WHEN end_hour NOT IN (SELECT end_hour FROM good_runs) THEN 'not_run'
            WHEN created_pages IS NULL THEN 'empty'
            ELSE 'served'
        END AS status
    FROM requested
    LEFT JOIN (SELECT * FROM entries SEMI JOIN good_runs USING (end_hour))
        USING (report, start_hour, end_hour)
)

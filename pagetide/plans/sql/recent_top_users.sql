WITH {{stored_rows}},
{{report_entries}},
{{good_runs}}
SELECT start_hour, end_hour, user_id, user_name, created_pages, page_titles
FROM entries SEMI JOIN good_runs USING (end_hour)
WHERE report = 'user_stats' AND start_hour = TIMESTAMP '2025-03-07 08:00:00'

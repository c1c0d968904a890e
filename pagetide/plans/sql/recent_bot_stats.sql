WITH {{stored_rows}},
{{report_entries}},
{{good_runs}}
SELECT start_hour, end_hour, statistics
FROM domain_reports SEMI JOIN good_runs USING (end_hour)
WHERE report = 'domain_bot_stats' AND start_hour = TIMESTAMP '2025-03-07 08:00:00'

WITH {{stored_rows}},
{{report_entries}},
{{good_runs}}
SELECT start_hour AS time_start, end_hour AS time_end, statistics
FROM domain_reports SEMI JOIN good_runs USING (end_hour)
WHERE report = 'domain_stats'
    AND start_hour BETWEEN TIMESTAMP '2025-03-07 08:00:00' AND TIMESTAMP '2025-03-07 13:00:00'

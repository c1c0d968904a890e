WITH {{stored_rows}},
{{report_entries}},
{{good_runs}}
SELECT report, start_hour, end_hour, domain, user_id, created_pages
FROM entries ANTI JOIN good_runs USING (end_hour)
WHERE end_hour >= (SELECT date_trunc('hour', min(started_at)) FROM report_runs)
    AND end_hour <= (SELECT max(started_at) FROM report_runs)

WITH {{stored_rows}},
{{report_entries}},
{{good_runs}}
SELECT
    report,
    start_hour,
    end_hour,
    run_id,
    count(*)::INT AS entries,
    sum(created_pages)::BIGINT AS created_pages
FROM entries JOIN good_runs USING (end_hour)
GROUP BY ALL

WITH earlier AS (
    WITH {{stored_rows}},
    {{report_entries}}
    SELECT * FROM entries
),
later AS (
    WITH page_rows AS (
        SELECT * FROM (SELECT * FROM late_writes UNION ALL BY NAME SELECT * FROM page_time_table)
        WHERE rev_timestamp IS NOT NULL AND page_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rev_timestamp, page_id ORDER BY seq DESC NULLS LAST) = 1
    ),
    user_rows AS (
        SELECT * FROM (SELECT * FROM late_writes UNION ALL BY NAME SELECT * FROM user_time_table)
        WHERE rev_timestamp IS NOT NULL AND user_id IS NOT NULL AND user_text IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY rev_timestamp, user_id, user_text ORDER BY seq DESC NULLS LAST) = 1
    ),
    {{report_entries}}
    SELECT * FROM entries
),
either AS (
    SELECT report, start_hour, end_hour, domain, user_id, created_pages AS old_pages FROM earlier
    UNION ALL BY NAME
    SELECT
        report, start_hour, end_hour, domain, user_id, created_pages AS new_pages,
        if(report = 'user_stats', coalesce(strlen(array_to_string(page_titles, '')), 0), NULL)
            AS title_bytes
    FROM later
)
SELECT
    report, start_hour, end_hour, domain, user_id,
    max(old_pages) AS old_pages,
    max(new_pages) AS new_pages,
    (report, start_hour) NOT IN (SELECT (report, start_hour) FROM later) AS withdrawn,
    max(title_bytes) AS title_bytes
FROM either
GROUP BY report, start_hour, end_hour, domain, user_id

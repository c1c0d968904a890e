-- The entries of all three reports for every window, from page_rows and user_rows.
hours_back AS (SELECT to_hours(range) AS back FROM range(6)),
window_entries AS (
    SELECT
        'domain_stats' AS report,
        date_trunc('hour', rev_timestamp) AS start_hour,
        domain,
        count(*)::INT AS created_pages
    FROM page_rows
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'domain_bot_stats' AS report,
        date_trunc('hour', rev_timestamp) - back AS start_hour,
        domain,
        count(*)::INT AS created_pages
    FROM page_rows, hours_back
    WHERE user_is_bot
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        *,
        row_number() OVER (PARTITION BY start_hour ORDER BY created_pages DESC, user_id)::INT
            AS place
    FROM (
        SELECT
            'user_stats' AS report,
            date_trunc('hour', rev_timestamp) - back AS start_hour,
            user_id,
            count(page_id)::INT AS created_pages,
            last(user_text ORDER BY rev_timestamp, user_text) AS user_name,
            coalesce(list(page_title ORDER BY page_title) FILTER (page_title IS NOT NULL), [])
                AS page_titles
        FROM user_rows, hours_back
        GROUP BY ALL
    )
    QUALIFY place <= 20
),
entries AS (
    SELECT *, start_hour + to_hours(if(report = 'domain_stats', 1, 6)) AS end_hour
    FROM window_entries
),
domain_reports AS (
    SELECT
        report,
        start_hour,
        end_hour,
        list({domain: domain, created_pages: created_pages} ORDER BY domain NULLS FIRST)
            AS statistics
    FROM entries
    WHERE report <> 'user_stats'
    GROUP BY ALL
)

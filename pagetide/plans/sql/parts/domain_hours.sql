hourly AS (
    SELECT
        domain,
        date_trunc('hour', rev_timestamp) AS start_hour,
        count(*) AS pages,
        count(*) FILTER (user_is_bot) AS bot_pages
    FROM page_time_table
    WHERE domain IS NOT NULL
    GROUP BY ALL
)

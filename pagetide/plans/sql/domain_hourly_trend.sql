WITH {{domain_hours}},
all_hours AS (
    SELECT
        domain,
        unnest(generate_series(min(start_hour), max(start_hour), INTERVAL 1 HOUR)) AS start_hour
    FROM hourly
    GROUP BY domain
),
series AS (
    SELECT domain, start_hour, coalesce(pages, 0) AS created_pages
    FROM all_hours LEFT JOIN hourly USING (domain, start_hour)
)
SELECT
    *,
    created_pages - lag(created_pages) OVER in_order AS hourly_change,
    (sum(created_pages) OVER (in_order ROWS 5 PRECEDING))::BIGINT AS six_hour_pages,
    (sum(created_pages) OVER in_order)::BIGINT AS running_pages
FROM series
WINDOW in_order AS (PARTITION BY domain ORDER BY start_hour)

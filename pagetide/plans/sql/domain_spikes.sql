WITH {{domain_hours}}
SELECT
    domain,
    start_hour,
    pages AS created_pages,
    bot_pages,
    coalesce(sum(pages) OVER previous_day, 0)::BIGINT AS previous_day_pages
FROM hourly
WINDOW previous_day AS (
    PARTITION BY domain ORDER BY start_hour
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY 8 * pages > previous_day_pages + 24
    AND start_hour >= (SELECT min(start_hour) + INTERVAL 24 HOUR FROM hourly)

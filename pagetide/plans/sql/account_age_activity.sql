WITH {{pages}},
registered AS (
    SELECT *, performer.user_registration_dt AS since FROM pages WHERE user_id IS NOT NULL
),
aged AS (
    SELECT
        domain,
        user_id,
        (epoch_us(rev_timestamp) - CASE
            WHEN regexp_matches(since, '[+-]\d\d:\d\d$')
                THEN epoch_us(try_cast(since AS TIMESTAMPTZ))
            ELSE epoch_us(try_cast(since AS TIMESTAMP))
        END) / 86400e6 AS days
    FROM registered
)
SELECT
    domain,
    CASE
        WHEN days IS NULL OR days < 0 THEN 'unknown'
        WHEN days < 1 THEN 'first_day'
        WHEN days < 30 THEN 'first_month'
        WHEN days < 365 THEN 'first_year'
        ELSE 'older'
    END AS age_band,
    count(*) AS created_pages,
    count(DISTINCT user_id) AS user_count
FROM aged
GROUP BY ALL

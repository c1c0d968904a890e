WITH asked AS (
    SELECT *, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?' AS form
    FROM read_requests
    WHERE endpoint = 'get_users_active_in_time_range'
),
ranges AS (
    SELECT
        request_id,
        if(regexp_full_match(start_time, form), try_cast(start_time AS TIMESTAMP), NULL)
            AS range_start,
        if(regexp_full_match(end_time, form), try_cast(end_time AS TIMESTAMP), NULL) AS range_end
    FROM asked
)
SELECT
    *,
    CASE
        WHEN range_start IS NULL OR range_end IS NULL THEN 'unreadable'
        WHEN range_start > range_end THEN 'reversed'
        ELSE 'ok'
    END AS status,
    CASE WHEN range_start IS NOT NULL AND range_end IS NOT NULL THEN (
        SELECT count(page_id) FROM user_time_table
        WHERE rev_timestamp BETWEEN range_start AND range_end
    ) END AS created_pages
FROM ranges

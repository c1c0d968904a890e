-- The last successful run of each hour.
good_runs AS (
    SELECT date_trunc('hour', started_at) AS end_hour, started_at, run_id
    FROM report_runs
    WHERE exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY end_hour ORDER BY started_at DESC, run_id DESC) = 1
)

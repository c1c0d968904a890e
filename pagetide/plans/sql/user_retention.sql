WITH cohorts AS (
    SELECT user_id, min(rev_timestamp)::DATE AS cohort_date FROM user_time_table GROUP BY ALL
),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT
    cohort_date,
    (rev_timestamp::DATE - cohort_date)::INT AS days_later,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    active_users / cohort_users AS retention
FROM user_time_table JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_users

WITH visits AS (
    SELECT DISTINCT user_id, month_start, min(month_start) OVER (PARTITION BY user_id) AS cohort
    FROM by_user WHERE rated_at IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, month_start) AS INTEGER) AS months_since,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM visits JOIN sizes USING (cohort) GROUP BY cohort, month_start, cohort_users

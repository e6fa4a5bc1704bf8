WITH active AS (
    SELECT DISTINCT user_id, CAST(date AS DATE) AS date FROM user_visit_action WHERE user_id <> 0
),
first_seen AS (
    SELECT user_id, min(date) AS cohort_date FROM active GROUP BY user_id
),
sizes AS (
    SELECT cohort_date, count(*) AS cohort_size FROM first_seen GROUP BY cohort_date
)
SELECT cohort_date, date, date - cohort_date AS day_number, count(*) AS user_count, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN first_seen USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, date, cohort_size

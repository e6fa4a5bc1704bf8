WITH visits AS (
    SELECT CAST(v.date AS DATE) AS date, c.area, v.session_id, nullif(v.user_id, 0) AS user_id
    FROM user_visit_action v LEFT JOIN city_info c USING (city_id)
)
SELECT date, area, count(*) AS action_count, count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM visits WHERE area IS NOT NULL GROUP BY date, area
UNION ALL
SELECT date, NULL, count(*), count(DISTINCT session_id), count(DISTINCT user_id) FROM visits GROUP BY date
UNION ALL
SELECT NULL, area, count(*), count(DISTINCT session_id), count(DISTINCT user_id) FROM visits WHERE area IS NOT NULL GROUP BY area
UNION ALL
SELECT NULL, NULL, count(*), count(DISTINCT session_id), count(DISTINCT user_id) FROM visits HAVING count(*) > 0

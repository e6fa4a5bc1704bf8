WITH kept AS (
    SELECT a.*, CAST(a.action_time AS TIMESTAMP) AS seen_at, c.city_name
    FROM user_visit_action a
    JOIN (SELECT DISTINCT * FROM user_info) u USING (user_id)
    LEFT JOIN city_info c USING (city_id)
    WHERE a.date BETWEEN '2026-10-08' AND '2026-10-28' AND u.age BETWEEN 20 AND 50
      AND u.professional IN ('engineer', 'nurse', 'student', 'teacher') AND u.gender IN ('F', 'M')
),
reached AS (
    SELECT session_id FROM kept GROUP BY session_id
    HAVING bool_or(city_name IN ('Quellmoor', 'Varnhollow', 'Ondrava', 'Søvlund'))
       AND bool_or(lower(trim(search_keyword, ' ')) IN ('matcha', 'notebook', 'headphones', 'backpack'))
       AND bool_or(click_category_id IN (1, 2, 3, 4, 5))
)
SELECT session_id, user_id, min(seen_at) AS start_time, max(seen_at) AS end_time, count(*) AS action_count,
       count(*) FILTER (WHERE click_category_id <> -1) AS click_count
FROM kept WHERE session_id IN (SELECT session_id FROM reached)
GROUP BY session_id, user_id

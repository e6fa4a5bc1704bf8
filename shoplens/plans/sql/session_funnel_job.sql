WITH ordered AS (
    SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY CAST(action_time AS TIMESTAMP), page_id) AS place
    FROM user_visit_action
),
step1 AS (SELECT session_id, min(place) AS place FROM ordered WHERE page_id = 1 GROUP BY session_id),
step2 AS (
    SELECT o.session_id, min(o.place) AS place FROM ordered o JOIN step1 s ON o.session_id = s.session_id AND o.place > s.place
    WHERE o.page_id = 2 GROUP BY o.session_id
),
step3 AS (
    SELECT o.session_id, min(o.place) AS place FROM ordered o JOIN step2 s ON o.session_id = s.session_id AND o.place > s.place
    WHERE o.page_id = 3 GROUP BY o.session_id
),
step4 AS (
    SELECT o.session_id, min(o.place) AS place FROM ordered o JOIN step3 s ON o.session_id = s.session_id AND o.place > s.place
    WHERE o.page_id = 4 GROUP BY o.session_id
),
step5 AS (
    SELECT o.session_id, min(o.place) AS place FROM ordered o JOIN step4 s ON o.session_id = s.session_id AND o.place > s.place
    WHERE o.page_id = 5 GROUP BY o.session_id
),
step6 AS (
    SELECT o.session_id, min(o.place) AS place FROM ordered o JOIN step5 s ON o.session_id = s.session_id AND o.place > s.place
    WHERE o.page_id = 6 GROUP BY o.session_id
),
step7 AS (
    SELECT o.session_id, min(o.place) AS place FROM ordered o JOIN step6 s ON o.session_id = s.session_id AND o.place > s.place
    WHERE o.page_id = 7 GROUP BY o.session_id
),
counts AS (
    SELECT 1 AS step, 1 AS page_id, count(*) AS session_count FROM step1
    UNION ALL
    SELECT 2 AS step, 2 AS page_id, count(*) AS session_count FROM step2
    UNION ALL
    SELECT 3 AS step, 3 AS page_id, count(*) AS session_count FROM step3
    UNION ALL
    SELECT 4 AS step, 4 AS page_id, count(*) AS session_count FROM step4
    UNION ALL
    SELECT 5 AS step, 5 AS page_id, count(*) AS session_count FROM step5
    UNION ALL
    SELECT 6 AS step, 6 AS page_id, count(*) AS session_count FROM step6
    UNION ALL
    SELECT 7 AS step, 7 AS page_id, count(*) AS session_count FROM step7
)
SELECT step, page_id, session_count,
       session_count / nullif(lag(session_count) OVER (ORDER BY step), 0) AS step_ratio,
       session_count / nullif(first_value(session_count) OVER (ORDER BY step), 0) AS total_ratio
FROM counts

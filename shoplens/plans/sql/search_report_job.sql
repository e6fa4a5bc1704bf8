WITH log AS (
    SELECT row_number() OVER () AS id, session_id, CAST(action_time AS TIMESTAMP) AS seen_at, lower(trim(search_keyword, ' ')) AS keyword,
           CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action
),
followed AS (
    SELECT a.id, a.kind, arg_min(s.keyword, (-epoch(s.seen_at), s.keyword)) AS keyword
    FROM log a JOIN log s ON a.session_id = s.session_id AND s.keyword IS NOT NULL AND s.seen_at <= a.seen_at
    WHERE a.kind IS NOT NULL GROUP BY a.id, a.kind
),
searches AS (
    SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count FROM log WHERE keyword IS NOT NULL GROUP BY keyword
)
SELECT s.keyword, search_count, session_count, count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM searches s LEFT JOIN followed f USING (keyword)
GROUP BY s.keyword, search_count, session_count

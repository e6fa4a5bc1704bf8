WITH actions AS (
    SELECT
        TRY_CAST(date AS DATE) AS date,
        user_id,
        session_id,
        page_id,
        TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
        search_keyword,
        click_category_id,
        click_product_id,
        list_filter(list_transform(string_split(order_category_ids, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)), lambda x: x IS NOT NULL) AS order_category_ids,
        list_filter(list_transform(string_split(order_product_ids, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)), lambda x: x IS NOT NULL) AS order_product_ids,
        list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)), lambda x: x IS NOT NULL) AS pay_category_ids,
        list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)), lambda x: x IS NOT NULL) AS pay_product_ids,
        city_id
    FROM user_visit_action
    WHERE TRY_CAST(date AS DATE) IS NOT NULL
      AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
users AS (
    SELECT DISTINCT * FROM user_info
),
qualifying AS (
    SELECT a.*, u.age
    FROM actions a JOIN users u USING (user_id)
    WHERE a.date BETWEEN DATE '2026-10-08' AND DATE '2026-10-28'
      AND u.age BETWEEN 20 AND 50
)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, age FROM qualifying

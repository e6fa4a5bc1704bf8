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
ordered AS (
    SELECT session_id, page_id AS from_page, action_time AS from_time,
           lead(page_id) OVER w AS to_page, lead(action_time) OVER w AS to_time
    FROM actions
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
),
transitions AS (
    SELECT session_id, from_page, to_page, from_time, to_time FROM ordered WHERE to_time IS NOT NULL
),
steps(from_page, to_page) AS (
    VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)
)
SELECT t.session_id, t.from_page, t.to_page, t.from_time, t.to_time
FROM transitions t JOIN steps s ON t.from_page = s.from_page AND t.to_page = s.to_page

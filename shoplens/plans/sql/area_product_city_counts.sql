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
enriched AS (
    SELECT a.date, a.session_id, a.click_product_id, p.product_name, a.city_id, c.city_name, c.area
    FROM actions a
    JOIN city_info c ON a.city_id = c.city_id
    JOIN product_info p ON a.click_product_id = p.product_id
)
SELECT area, product_name, city_name, count(*) AS click_count FROM enriched GROUP BY ALL

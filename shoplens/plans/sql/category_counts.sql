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
events AS (
    SELECT session_id, action_time, click_category_id AS category_id, 'click' AS kind
    FROM actions WHERE click_category_id <> -1
    UNION ALL
    SELECT session_id, action_time, UNNEST(order_category_ids) AS category_id, 'order' AS kind
    FROM actions WHERE click_category_id = -1 AND order_category_ids IS NOT NULL
    UNION ALL
    SELECT session_id, action_time, UNNEST(pay_category_ids) AS category_id, 'pay' AS kind
    FROM actions WHERE click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
),
counts AS (
    SELECT category_id,
           count(*) FILTER (WHERE kind = 'click') AS click_count,
           count(*) FILTER (WHERE kind = 'order') AS order_count,
           count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM events GROUP BY category_id
)
SELECT category_id, click_count, order_count, pay_count FROM counts

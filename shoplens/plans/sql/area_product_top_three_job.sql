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
clicks AS (
    SELECT a.*, c.city_name, c.area
    FROM actions a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > 0
),
area_counts AS (
    SELECT area, click_product_id AS product_id, count(*) AS product_count FROM clicks GROUP BY area, click_product_id
),
named AS (
    SELECT ac.area, ac.product_id, p.product_name, ac.product_count
    FROM area_counts ac JOIN product_info p ON ac.product_id = p.product_id
),
per_city AS (
    SELECT area, click_product_id AS product_id, city_name, count(*) AS n FROM clicks GROUP BY ALL
),
ranked_city AS (
    SELECT *, sum(n) OVER (PARTITION BY area, product_id) AS total,
           row_number() OVER (PARTITION BY area, product_id ORDER BY n DESC, city_name) AS pos
    FROM per_city
),
shown AS (
    SELECT area, product_id, pos, city_name, (n * 2000 + total) // (2 * total) AS permille
    FROM ranked_city WHERE pos <= 2
),
labels AS (
    SELECT area, product_id,
           string_agg(city_name || ': ' || CAST(permille // 10 AS VARCHAR) || '.' || CAST(permille % 10 AS VARCHAR) || '%', ',' ORDER BY pos)
           || ',其他: ' || CAST(greatest(1000 - sum(permille), 0) // 10 AS VARCHAR) || '.' || CAST(greatest(1000 - sum(permille), 0) % 10 AS VARCHAR) || '%' AS city_click_ratio
    FROM shown GROUP BY area, product_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY area ORDER BY product_count DESC) AS rank FROM named
)
SELECT r.area, r.product_id, r.product_name, r.product_count, l.city_click_ratio
FROM ranked r JOIN labels l USING (area, product_id) WHERE r.rank <= 3

WITH orders AS (
    SELECT row_number() OVER () AS order_id, order_product_ids FROM user_visit_action WHERE order_product_ids IS NOT NULL
),
items AS (
    SELECT DISTINCT order_id, product_id, product_name
    FROM (SELECT order_id, TRY_CAST(regexp_extract(unnest(string_split(order_product_ids, ',')), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS product_id FROM orders)
    JOIN product_info USING (product_id)
),
pairs AS (
    SELECT a.product_id, a.product_name, b.product_id AS related_product_id, b.product_name AS related_product_name, count(*) AS pair_count
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pair_count DESC, related_product_id) AS rank FROM pairs
)
SELECT product_id, product_name, related_product_id, related_product_name, rank, pair_count,
       pair_count / (SELECT count(*) FROM items i WHERE i.product_id = ranked.product_id) AS confidence
FROM ranked WHERE rank <= 3

WITH records AS (
    SELECT DISTINCT ON (topic_partition, log_offset) string_split(value, ' ') AS f FROM ad_click_log
),
clicks AS (
    SELECT CAST(f[1] AS BIGINT) AS ms, f[4] AS user_id, f[5] AS ad_id
    FROM records
    WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) <= 9223372036854775
),
orders AS (
    SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS user_id, epoch_ms(CAST(action_time AS TIMESTAMP)) AS ms
    FROM user_visit_action WHERE order_product_ids IS NOT NULL AND user_id <> 0
),
credited AS (
    SELECT o.id, any_value(o.user_id) AS user_id, arg_min(c.ad_id, (-c.ms, c.ad_id)) AS ad_id
    FROM orders o JOIN clicks c ON c.user_id = o.user_id AND c.ms <= o.ms
    GROUP BY o.id
),
per_ad AS (
    SELECT ad_id, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count FROM credited GROUP BY ad_id
)
SELECT ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count,
       coalesce(any_value(order_count), 0) AS order_count, coalesce(any_value(buyer_count), 0) AS buyer_count
FROM clicks LEFT JOIN per_ad USING (ad_id)
GROUP BY ad_id

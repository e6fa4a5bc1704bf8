WITH texts AS (
    SELECT order_category_ids AS raw FROM user_visit_action
    UNION SELECT order_product_ids FROM user_visit_action
    UNION SELECT pay_category_ids FROM user_visit_action
    UNION SELECT pay_product_ids FROM user_visit_action
),
parsed AS (
    SELECT raw, list_filter(list_transform(string_split(raw, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)), lambda x: x IS NOT NULL) AS ids FROM texts WHERE raw IS NOT NULL
)
SELECT raw, ids, CAST(len(ids) AS INTEGER) AS n_ids FROM parsed

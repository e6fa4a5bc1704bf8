WITH records AS (
    SELECT DISTINCT ON (topic_partition, log_offset) topic_partition, log_offset,
           timezone('UTC', arrival_time) AS arrival_time, value
    FROM ad_click_log
),
fields AS (
    SELECT *, string_split(value, ' ') AS f FROM records
),
checked AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms FROM fields
),
clicks AS (
    SELECT topic_partition, log_offset, arrival_time,
           make_timestamp(ms * 1000) AS ts, f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
    FROM checked
    WHERE len(f) >= 5 AND ms IS NOT NULL AND ms <= 9223372036854775
),
user_ad AS (
    SELECT CAST(ts AS DATE) AS date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
)
SELECT user_id, max(click_count) AS max_count FROM user_ad WHERE click_count > 60 GROUP BY user_id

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
batched AS (
    SELECT *, epoch_ms(arrival_time) // 3000 AS batch, CAST(ts AS DATE) AS date FROM clicks
),
per_batch AS (
    SELECT user_id, date, ad_id, batch, count(*) AS n FROM batched GROUP BY ALL
),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY user_id, date, ad_id ORDER BY batch
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM per_batch
),
bans AS (
    SELECT user_id, min(batch) AS ban_batch FROM running WHERE total > 60 GROUP BY user_id
),
accepted AS (
    SELECT b.* FROM batched b LEFT JOIN bans USING (user_id)
    WHERE bans.ban_batch IS NULL OR b.batch <= bans.ban_batch
)
SELECT user_id, ban_batch AS first_batch FROM bans

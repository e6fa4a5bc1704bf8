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
)
,as_of AS (
    SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS t FROM clicks
),
recent AS (
    SELECT c.ad_id, date_trunc('minute', c.ts) AS m, count(*) AS n
    FROM clicks c, as_of
    WHERE c.ts >= as_of.t - INTERVAL 3 MINUTE AND c.ts < as_of.t
    GROUP BY ALL
)
SELECT ad_id, to_json(list(map([strftime(m, '%H:%M')], [n]) ORDER BY m)) AS series
FROM recent GROUP BY ad_id

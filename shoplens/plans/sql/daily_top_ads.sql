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
daily AS (
    SELECT CAST(ts AS DATE) AS date, area, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
),
area_daily AS (
    SELECT date, area, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM daily GROUP BY ALL
),
top_ads AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, ad_id) AS rank
        FROM area_daily
    ) WHERE rank <= 3
)
SELECT date, area, to_json(list(map([ad_id], [click_count]) ORDER BY rank)) AS top_ads
FROM top_ads GROUP BY date, area

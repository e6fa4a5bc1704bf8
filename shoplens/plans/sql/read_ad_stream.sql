SELECT DISTINCT ON (topic_partition, log_offset) topic_partition, log_offset,
       timezone('UTC', arrival_time) AS arrival_time, value
FROM ad_click_log

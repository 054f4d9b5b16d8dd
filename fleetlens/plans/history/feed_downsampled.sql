-- Ten-minute count, minimum, mean and maximum of every numeric series.
SELECT host, item_key, clock // 600 * 600 AS bucket, count(*) AS num, min(value_num) AS value_min,
       avg(value_num) AS value_avg, max(value_num) AS value_max
FROM {{first_sent_samples}}
WHERE value_num IS NOT NULL
GROUP BY ALL

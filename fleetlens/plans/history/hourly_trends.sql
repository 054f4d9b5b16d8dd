-- Hourly count, minimum, mean and maximum of the items that keep trends.
SELECT itemid, clock // 3600 * 3600 AS hour_start, count(*) AS num, min(value_num) AS value_min,
       avg(value_num) AS value_avg, max(value_num) AS value_max
FROM {{last_stored_rows}} JOIN metric_items USING (itemid)
WHERE keep_trends AND value_num IS NOT NULL
GROUP BY ALL

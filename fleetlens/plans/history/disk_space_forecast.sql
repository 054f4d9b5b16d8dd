-- Each host's free-space line and the days until it reaches ten percent.
SELECT host, count(*) AS points, regr_slope(value_num, days) AS slope_per_day,
       regr_intercept(value_num, days) AS free_now,
       CASE WHEN free_now <= 10 THEN 0
            WHEN slope_per_day < -0.001 THEN (10 - free_now) / slope_per_day END AS days_left
FROM (SELECT *, (clock - max(clock) OVER ()) / 86400 AS days FROM {{last_stored_rows}})
JOIN {{registered_items}} USING (itemid)
WHERE item_key = 'vfs.percent_free' AND value_num IS NOT NULL
GROUP BY host
HAVING points >= 2

-- Five-minute maximum and sixteen-minute minimum at every numeric sample.
SELECT host, item_key, clock, value_num, max(value_num) OVER (w RANGE 299 PRECEDING) AS max_5m,
       min(value_num) OVER (w RANGE 959 PRECEDING) AS min_16m
FROM {{first_sent_samples}}
WHERE value_num IS NOT NULL
WINDOW w AS (PARTITION BY host, item_key ORDER BY clock)

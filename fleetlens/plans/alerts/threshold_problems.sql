-- Runs of samples beyond their limit.
WITH turns AS (
    SELECT * FROM {{limited_samples}}
    QUALIFY breached <> lag(breached, 1, false) OVER (PARTITION BY host, item_key ORDER BY clock)
)
SELECT host, item_key, clock AS start_clock,
       lead(clock) OVER (PARTITION BY host, item_key ORDER BY clock) AS end_clock
FROM turns
QUALIFY breached

-- Gaps of more than ten minutes in every series.
SELECT host, item_key, clock + 600 AS start_clock,
       lead(clock) OVER (PARTITION BY host, item_key ORDER BY clock) AS end_clock
FROM (SELECT DISTINCT host, item_key, clock FROM agent_samples)
QUALIFY coalesce(end_clock, max(clock) OVER ()) > start_clock

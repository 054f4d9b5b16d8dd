-- The two default user metrics as samples.
WITH sessions AS (SELECT DISTINCT * FROM session_snapshots)
SELECT host, 'custom.idle_in_transaction[]' AS item_key, clock,
       (count(*) FILTER (state LIKE 'idle in transaction%'))::DOUBLE AS value_num,
       NULL::VARCHAR AS value_text
FROM sessions
GROUP BY host, clock
UNION ALL
SELECT host, 'custom.oldest_query[]', clock, NULL, first(query ORDER BY query_start, pid)
FROM sessions
WHERE state = 'active' AND query IS NOT NULL AND query_start IS NOT NULL
GROUP BY host, clock

-- Transactions older than five hours when last seen.
SELECT host, pid, xact_start, min(clock) AS first_seen, max(clock) AS last_seen,
       (max(clock) * 1000000 - epoch_us(xact_start)) / 1e6 AS age, count(*) AS snapshots,
       count(*) FILTER (state LIKE 'idle in transaction%') AS idle_snapshots,
       last(state ORDER BY clock) AS last_state, last(query ORDER BY clock) AS last_query
FROM (SELECT DISTINCT * FROM session_snapshots)
GROUP BY host, pid, xact_start
HAVING max(clock) * 1000000 - epoch_us(xact_start) > 18000000000

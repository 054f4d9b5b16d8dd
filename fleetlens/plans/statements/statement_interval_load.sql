-- Calls and time of each statement since its previous snapshot.
SELECT *, time_delta / nullif(calls_delta, 0) AS mean_ms
FROM (
    SELECT host, clock, queryid, dbid, userid, clock - lag(clock) OVER w AS seconds,
           calls - lag(calls) OVER w AS calls_delta,
           total_exec_time - lag(total_exec_time) OVER w AS time_delta
    FROM (SELECT DISTINCT * FROM statement_stats)
    WINDOW w AS (PARTITION BY host, queryid, dbid, userid ORDER BY clock)
)
WHERE calls_delta >= 0 AND time_delta >= 0

-- Each registered host's peaks of running and blocked sessions per hour, and its longest statement.
WITH running AS MATERIALIZED (FROM {{wait_queries}}),
snapshots AS (
    SELECT host, clock, floor(clock / 3600)::BIGINT * 3600 AS hour_start,
           coalesce(running, 0) AS running, coalesce(blocked, 0) AS blocked
    FROM (SELECT DISTINCT host, clock FROM session_snapshots WHERE host IN (SELECT name FROM monitored_hosts))
    LEFT JOIN (SELECT host, clock, count(*) AS running FROM running GROUP BY ALL) USING (host, clock)
    LEFT JOIN (SELECT host, clock, count(DISTINCT blocked_pid) AS blocked
               FROM {{blocked_sessions}} GROUP BY ALL) USING (host, clock)
), hours AS (
    SELECT host, hour_start, count(*) AS snapshots, max(running) AS peak_running, max(blocked) AS peak_blocked,
           first(clock ORDER BY blocked DESC, clock) FILTER (blocked > 0) AS worst_clock
    FROM snapshots GROUP BY ALL
), longest AS (
    SELECT host, floor(clock / 3600)::BIGINT * 3600 AS hour_start, runtime AS longest_runtime,
           query AS longest_query
    FROM running WHERE runtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, hour_start ORDER BY runtime DESC, clock, pos) = 1
)
SELECT * FROM hours LEFT JOIN longest USING (host, hour_start)

-- Wait events of active sessions per host and hour.
WITH sessions AS (SELECT DISTINCT *, clock // 3600 * 3600 AS hour_start FROM session_snapshots),
hours AS (SELECT host, hour_start, count(DISTINCT clock) AS snapshots FROM sessions GROUP BY ALL)
SELECT host, hour_start, wait_event_type, wait_event, count(*) AS observations,
       count(*) / snapshots AS avg_sessions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY host, hour_start) AS percent
FROM sessions JOIN hours USING (host, hour_start)
WHERE state = 'active'
GROUP BY host, hour_start, wait_event_type, wait_event, snapshots

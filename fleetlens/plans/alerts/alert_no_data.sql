-- Gaps of more than ten minutes between the polls of registered hosts.
WITH heard AS (
    SELECT DISTINCT name AS host, coalesce(clock, (SELECT min(clock) FROM node_polls)) AS clock
    FROM monitored_hosts LEFT JOIN node_polls p ON p.host = name
)
SELECT host, clock + 600 AS start_clock,
       lead(clock) OVER (PARTITION BY host ORDER BY clock) AS end_clock,
       'HIGH' AS severity, 'Operations-DBA' AS team
FROM heard
QUALIFY coalesce(end_clock, (SELECT max(clock) FROM node_polls)) > start_clock

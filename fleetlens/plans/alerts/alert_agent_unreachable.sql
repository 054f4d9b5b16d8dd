-- Gaps of more than five minutes between the pings of registered hosts.
WITH heard AS (
    SELECT DISTINCT name AS host, coalesce(clock, (SELECT min(clock) FROM agent_samples)) AS clock
    FROM monitored_hosts LEFT JOIN agent_samples s ON s.host = name AND item_key = 'agent.ping'
)
SELECT host, clock + 300 AS start_clock,
       lead(clock) OVER (PARTITION BY host ORDER BY clock) AS end_clock,
       NULL::VARCHAR AS severity, NULL::VARCHAR AS team
FROM heard
QUALIFY coalesce(end_clock, (SELECT max(clock) FROM agent_samples)) > start_clock

-- The problems of the five rules that are evaluated at polls.
WITH health AS {{collect_node_health}},
good AS (SELECT * FROM health WHERE monitoring_state = 1),
evaluations AS (
    SELECT host, clock, 'collector_broken' AS rule,
           max(monitoring_state) OVER (PARTITION BY host ORDER BY clock RANGE 299 PRECEDING) = 0
               AS firing
    FROM health
    UNION ALL
    SELECT host, clock, 'node_down',
           max(state) OVER (PARTITION BY host ORDER BY clock RANGE 299 PRECEDING) = 0
    FROM good
    UNION ALL
    SELECT host, clock, 'member_unreachable',
           min(failed_members) OVER (PARTITION BY host ORDER BY clock RANGE 959 PRECEDING) > 0
    FROM good
    UNION ALL
    SELECT host, clock, 'members_changed',
           (visible_members <> lag(visible_members) OVER (PARTITION BY host ORDER BY clock)) IS TRUE
    FROM good
    UNION ALL
    SELECT host, clock, 'config_changed',
           (config_json <> lag(config_json) OVER (PARTITION BY host ORDER BY clock)) IS TRUE
    FROM (SELECT DISTINCT host, clock, config_json FROM node_polls WHERE config_json IS NOT NULL)
), turns AS (
    SELECT * FROM evaluations
    QUALIFY firing <> lag(firing, 1, false) OVER (PARTITION BY host, rule ORDER BY clock)
)
SELECT host, rule, clock AS start_clock,
       lead(clock) OVER (PARTITION BY host, rule ORDER BY clock) AS end_clock,
       CASE rule WHEN 'config_changed' THEN 'INFO' WHEN 'member_unreachable' THEN 'AVERAGE'
                 ELSE 'HIGH' END AS severity,
       if(rule = 'collector_broken', 'Operations-Monitoring', 'Operations-DBA') AS team
FROM turns
QUALIFY firing

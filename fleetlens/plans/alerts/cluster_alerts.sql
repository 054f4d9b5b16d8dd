-- The problems that do not start during a problem of a rule further up the chain.
WITH problems AS (
    SELECT *, CASE rule WHEN 'agent_unreachable' THEN 0 WHEN 'collector_broken' THEN 1
                        WHEN 'no_data' THEN 2 ELSE 3 END AS depth
    FROM (
        SELECT * FROM {{poll_rule_problems}}
        UNION ALL BY NAME SELECT *, 'no_data' AS rule FROM {{alert_no_data}}
        UNION ALL BY NAME SELECT *, 'agent_unreachable' AS rule FROM {{alert_agent_unreachable}}
    )
)
SELECT * EXCLUDE (depth)
FROM problems p
WHERE NOT EXISTS (
    SELECT 1 FROM problems a
    WHERE a.host = p.host AND a.depth < p.depth AND a.start_clock <= p.start_clock
      AND (a.end_clock IS NULL OR a.end_clock > p.start_clock)
)

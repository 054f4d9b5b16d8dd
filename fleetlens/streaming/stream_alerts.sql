-- The starts and ends of the problems of the sliding rules.
SELECT *
FROM (
    SELECT host, rule, unnest([start_clock, end_clock]) AS clock, unnest(['open', 'close']) AS event
    FROM {{poll_rule_problems}}
    WHERE rule IN ('collector_broken', 'node_down', 'member_unreachable')
)
WHERE clock IS NOT NULL

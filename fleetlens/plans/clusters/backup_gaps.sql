-- Periods in which a cluster's last successful backup was more than 25 hours old.
WITH protected AS (
    SELECT scope, clock FROM cluster_events WHERE succeeded AND action IN ('full', 'diff')
    UNION
    SELECT scope, min(clock) FROM cluster_events GROUP BY scope
)
SELECT scope, clock + 90000 AS start_clock,
       lead(clock) OVER (PARTITION BY scope ORDER BY clock) AS end_clock
FROM protected
WHERE scope <> ''
QUALIFY coalesce(end_clock, (SELECT max(clock) FROM cluster_events)) > start_clock

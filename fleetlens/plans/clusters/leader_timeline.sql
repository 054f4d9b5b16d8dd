-- The periods in which each host led its cluster.
WITH changes AS (
    SELECT *, role = 'master' AND action <> 'on_stop' AS leads
    FROM cluster_events
    WHERE scope <> '' AND role IN ('master', 'replica')
      AND action IN ('on_start', 'on_restart', 'on_role_change', 'on_stop')
    QUALIFY leads <> lag(leads, 1, false) OVER (PARTITION BY scope, host ORDER BY clock, event_id)
), periods AS (
    SELECT scope, host, clock AS start_clock,
           lead(clock) OVER (PARTITION BY scope, host ORDER BY clock, event_id) AS end_clock
    FROM changes
    QUALIFY leads AND end_clock IS DISTINCT FROM start_clock
)
SELECT *, EXISTS (
    SELECT 1 FROM periods o
    WHERE o.scope = p.scope AND o.host <> p.host
      AND (p.end_clock IS NULL OR o.start_clock < p.end_clock)
      AND (o.end_clock IS NULL OR p.start_clock < o.end_clock)
) AS contested
FROM periods p

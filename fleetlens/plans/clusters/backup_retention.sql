-- Which backups a retention of five full and thirty differential ones keeps.
WITH backups AS (
    SELECT *, row_number() OVER (PARTITION BY scope, action ORDER BY clock DESC) AS age,
           max(clock) FILTER (action = 'full') OVER (PARTITION BY scope ORDER BY clock)
               AS base_clock
    FROM (
        SELECT DISTINCT scope, clock, action FROM cluster_events
        WHERE scope <> '' AND succeeded AND action IN ('full', 'diff')
    )
)
SELECT b.scope, b.clock, b.action AS backup_type, b.base_clock,
       if(base.age <= 5 AND b.age <= 30, 'kept', 'expired') AS status
FROM backups b
LEFT JOIN backups base
       ON base.scope = b.scope AND base.clock = b.base_clock AND base.action = 'full'

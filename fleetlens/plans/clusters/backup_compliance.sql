-- Whether each cluster made the backup due at 01:00 on each day.
WITH scoped AS (SELECT * FROM cluster_events WHERE scope <> ''),
due AS (
    SELECT scope, min(clock) AS first_clock, unnest(generate_series(
        min(clock) // 86400 * 86400 + 3600, (SELECT max(clock) FROM scoped), 86400
    )) AS due_clock
    FROM scoped
    GROUP BY scope
), days AS (
    SELECT *, make_timestamp(due_clock * 1000000)::DATE AS day,
           if(dayofweek(day) = 0, 'full', 'diff') AS expected
    FROM due
    WHERE due_clock >= first_clock
)
SELECT d.scope, day, expected, count(DISTINCT (host, clock, action)) FILTER (host NOT NULL) AS runs,
       CASE WHEN bool_or(succeeded AND action = expected) THEN 'ok'
            WHEN bool_or(succeeded AND action = 'full') THEN 'fallback'
            WHEN count(host) > 0 THEN 'failed' ELSE 'missed' END AS status
FROM days d
LEFT JOIN scoped e ON e.scope = d.scope AND action IN ('full', 'diff')
                  AND clock >= due_clock AND clock < due_clock + 3600
GROUP BY d.scope, day, expected

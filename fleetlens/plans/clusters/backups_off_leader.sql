-- Backup runs on hosts that did not lead at the time.
SELECT r.scope, r.host, clock, action AS backup_type,
       count(l.host) AS leaders, min(l.host) AS leader
FROM (
    SELECT DISTINCT scope, host, clock, action FROM cluster_events
    WHERE scope <> '' AND action IN ('full', 'diff')
) r
LEFT JOIN {{leader_timeline}} l
       ON l.scope = r.scope AND start_clock <= clock AND clock < coalesce(end_clock, clock + 1)
GROUP BY r.scope, r.host, clock, action
HAVING count(*) FILTER (l.host = r.host) = 0

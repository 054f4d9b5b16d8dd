-- From each end of a leadership that no other leadership covers to the next start of one.
WITH periods AS {{leader_timeline}}
SELECT DISTINCT scope, p.end_clock AS start_clock,
       (SELECT min(o.start_clock) FROM periods o
        WHERE o.scope = p.scope AND o.start_clock > p.end_clock) AS end_clock
FROM periods p
WHERE p.end_clock IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM periods o
    WHERE o.scope = p.scope AND o.start_clock <= p.end_clock
      AND (o.end_clock IS NULL OR o.end_clock > p.end_clock)
)

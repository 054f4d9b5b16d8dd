-- Runs of consecutive snapshots in which a process waits.
WITH snapshots AS (
    SELECT *, row_number() OVER w AS n, lead(clock) OVER w AS next_clock
    FROM (SELECT host, clock FROM lock_snapshots UNION SELECT host, clock FROM session_snapshots)
    WINDOW w AS (PARTITION BY host ORDER BY clock)
), waits AS (
    SELECT *, n - row_number() OVER (PARTITION BY host, pid ORDER BY clock) AS run
    FROM (SELECT DISTINCT host, clock, pid FROM lock_snapshots WHERE NOT granted AND pid NOT NULL)
    JOIN snapshots USING (host, clock)
)
SELECT host, pid, min(clock) AS start_clock, max(clock) AS last_clock,
       last(next_clock ORDER BY clock) AS end_clock, count(*) AS snapshots
FROM waits
GROUP BY host, pid, run

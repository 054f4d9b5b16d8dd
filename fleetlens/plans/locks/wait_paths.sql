-- Every process with every process it waits for, directly or not, and the fewest waits between.
WITH RECURSIVE waits AS (
    SELECT *, count(*) OVER (PARTITION BY host, clock) AS longest
    FROM (SELECT DISTINCT host, clock, waiter, other FROM {{lock_pairs}} WHERE granted)
), paths AS (
    SELECT host, clock, waiter, other, 1 AS depth FROM waits
    UNION
    SELECT p.host, p.clock, p.waiter, w.other, depth + 1
    FROM paths p JOIN waits w ON w.host = p.host AND w.clock = p.clock AND w.waiter = p.other
    WHERE depth < longest
)
SELECT host, clock, waiter, other, min(depth) AS depth FROM paths GROUP BY ALL

-- Conflicts between waiters and holders per host, kind of lock and relation.
WITH per_clock AS (
    SELECT host, locktype, database, relation, clock, count(*) AS pairs,
           count(DISTINCT waiter) AS waiters
    FROM (SELECT DISTINCT * FROM {{lock_pairs}} WHERE granted)
    GROUP BY ALL
)
SELECT host, locktype, database, relation, sum(pairs)::BIGINT AS conflicts, count(*) AS snapshots,
       max(waiters) AS max_waiters, max(clock) AS last_clock
FROM per_clock
GROUP BY ALL

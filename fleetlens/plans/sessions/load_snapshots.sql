-- Landed snapshot rows per table and day, by what becomes of them.
WITH distinct_rows AS (
    SELECT 'session_snapshots' AS source, host, clock, copies
    FROM (SELECT *, count(*) AS copies FROM session_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'lock_snapshots', host, clock, copies
    FROM (SELECT *, count(*) AS copies FROM lock_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'statement_stats', host, clock, copies
    FROM (SELECT *, count(*) AS copies FROM statement_stats GROUP BY ALL)
)
SELECT source, make_timestamp(clock * 1000000)::DATE AS day, sum(copies)::BIGINT AS rows_read,
       sum(copies - 1)::BIGINT AS rows_repeated, count(name) AS rows_stored,
       count(*) - count(name) AS rows_quarantined
FROM distinct_rows LEFT JOIN (SELECT DISTINCT name FROM monitored_hosts) ON name = host
GROUP BY ALL

-- The objects of every activity dump; one row of nulls for an empty dump.
WITH work AS (
    SELECT DISTINCT * FROM session_snapshots
    WHERE regexp_matches(lower(query), '^(select|with|insert|update|delete|create)')
)
SELECT host, clock, count(pid) OVER (PARTITION BY host, clock) AS entries, datname,
       (clock * 1000000 - epoch_us(query_start)) / 1e6 AS duration, query
FROM (SELECT DISTINCT host, clock FROM session_snapshots)
LEFT JOIN work USING (host, clock)

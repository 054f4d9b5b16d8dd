-- Sessions of every snapshot grouped by statement.
SELECT host, clock, md5(query) AS id, datname, application_name, state, query,
       sum(clock * 1000000 - epoch_us(query_start)) / 1e6 AS duration, count(*) AS count
FROM (SELECT DISTINCT * FROM session_snapshots)
WHERE query <> '' AND NOT regexp_matches(lower(query), '^(commit|end|begin|show|set)')
GROUP BY ALL

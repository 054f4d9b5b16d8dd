-- The first 20 shown statements of each host's newest recent dump.
WITH newest AS (
    SELECT host, max(clock) AS clock FROM statement_stats
    WHERE clock > (SELECT max(clock) FROM statement_stats) - 600
    GROUP BY host
), shown AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY host ORDER BY dump.pos)::INT AS pos)
    FROM {{collect_statement_dump}} dump JOIN newest USING (host, clock)
    WHERE regexp_matches(lower(query), '^(select|with|insert|update|delete|create|drop)')
)
SELECT host, pos, clock, lower(query) AS query, calls, _avg AS average, _rows AS rows_returned,
       _time AS total, _cpu AS cpu
FROM shown
WHERE pos <= 20

-- The activity panel with each field filtered on its own and lined up by position.
WITH lists AS (
    SELECT host, as_of, list(query ORDER BY n) FILTER (query IS NOT NULL) AS queries,
           list(o ->> 'query_start' ORDER BY n) FILTER ((o ->> 'query_start') NOT NULL) AS starts,
           list(o ->> 'datname' ORDER BY n) FILTER ((o ->> 'datname') <> '') AS names
    FROM {{newest_dump_objects}}
    WHERE name = 'PostgreSQL: pg_stat_activity dump'
    GROUP BY host, as_of
), lined_up AS (
    SELECT host, generate_subscripts(queries, 1) AS n, unnest(queries) AS query,
           unnest(names) AS datname,
           (as_of * 1000000 - epoch_us(try_cast(upper(unnest(starts)) AS TIMESTAMPTZ))) / 1e6
               AS duration
    FROM lists
)
SELECT host,
       row_number() OVER (PARTITION BY host ORDER BY duration DESC NULLS FIRST, n)::INT AS pos,
       query, duration
FROM lined_up
WHERE query IS NOT NULL AND contains(datname, 'ledger')
QUALIFY pos <= 20

-- The numbers of every object in the newest statement dumps; query is null if it is not shown.
SELECT host, n, query, try_cast((o -> 'calls')::VARCHAR AS BIGINT) AS calls,
       try_cast((o -> '_avg')::VARCHAR AS DOUBLE) AS average,
       try_cast((o -> '_rows')::VARCHAR AS DOUBLE) AS rows_returned,
       try_cast((o -> '_time')::VARCHAR AS DOUBLE) AS total,
       try_cast((o -> '_cpu')::VARCHAR AS DOUBLE) AS cpu
FROM {{newest_dump_objects}}
WHERE name = 'PostgreSQL: pg_stat_statements dump'

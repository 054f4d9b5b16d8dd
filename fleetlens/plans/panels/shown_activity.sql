-- The shown statements of the newest activity dumps with their age.
SELECT host, clock, n, query, o ->> 'datname' AS datname,
       coalesce(
           (as_of * 1000000 - epoch_us(try_cast(upper(o ->> 'query_start') AS TIMESTAMPTZ))) / 1e6,
           try_cast((o -> 'duration')::VARCHAR AS DOUBLE) + (as_of - clock)
       ) AS duration
FROM {{newest_dump_objects}}
WHERE name = 'PostgreSQL: pg_stat_activity dump' AND query IS NOT NULL

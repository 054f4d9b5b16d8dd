-- The 20 most called statements per host.
WITH numbers AS (
    SELECT host, n, query, list_transform(
        ['calls', 'min_calls', 'max_calls', 'avg_calls', 'rows_ret', 'total_time',
         'percentage_cpu'],
        lambda field: try_cast(json_extract(o, field)::VARCHAR AS BIGINT)
    ) AS v
    FROM {{newest_dump_objects}}
    WHERE name = 'PostgreSQL: pg_stat_statements dump' AND query IS NOT NULL
)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY v[1] DESC NULLS FIRST, n)::INT AS pos,
       query, v[1] AS calls, v[2] AS minimum, v[3] AS maximum, v[4] AS average,
       v[5] AS rows_returned, v[6] AS total, v[7] AS cpu
FROM numbers
QUALIFY pos <= 20

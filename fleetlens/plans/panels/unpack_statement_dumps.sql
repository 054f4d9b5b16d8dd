-- The objects of all stored statement dumps, of both layouts.
WITH dumps AS (
    SELECT itemid, clock, host,
           json_extract(CASE WHEN json_valid(value_text) THEN value_text END, '$[*]') AS objects
    FROM {{last_stored_rows}} JOIN {{registered_items}} USING (itemid)
    WHERE name = 'PostgreSQL: pg_stat_statements dump'
), numbers AS (
    SELECT *, list_transform(
        [['_min', 'min_calls'], ['_avg', 'avg_calls'], ['_max', 'max_calls'], ['_rows', 'rows_ret'],
         ['_time', 'total_time'], ['_cpu', 'percentage_cpu']],
        lambda names: coalesce(try_cast(json_extract(o, names[1])::VARCHAR AS DOUBLE),
                               try_cast(json_extract(o, names[2])::VARCHAR AS DOUBLE))
    ) AS v
    FROM (
        SELECT itemid, clock, host, unnest(objects) AS o, generate_subscripts(objects, 1) AS n
        FROM dumps
    )
)
SELECT itemid, clock, n::INT AS pos, host,
       CASE WHEN json_type(o, '$.query') = 'VARCHAR' THEN o ->> 'query' END AS query,
       try_cast((o -> 'calls')::VARCHAR AS BIGINT) AS calls, v[1] AS minimum, v[2] AS average,
       v[3] AS maximum, v[4] AS rows_returned, v[5] AS total, v[6] AS cpu
FROM numbers

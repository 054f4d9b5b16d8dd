-- The objects of each host's newest recent dump of each kind, in lower case.
WITH newest AS (
    SELECT host, name, clock, as_of, lower(value_text) AS dump
    FROM {{recent_history}}
    WHERE name LIKE 'PostgreSQL: % dump'
    QUALIFY row_number() OVER (PARTITION BY host, name ORDER BY clock DESC, seq DESC) = 1
), arrays AS (
    SELECT *, json_extract(CASE WHEN json_valid(dump) THEN dump END, '$[*]') AS objects FROM newest
), unpacked AS (
    SELECT host, name, clock, as_of, unnest(objects) AS o, generate_subscripts(objects, 1) AS n
    FROM arrays
)
SELECT *, CASE WHEN regexp_matches(o ->> 'query', '^(select|with|insert|update|delete|create|drop)')
               THEN o ->> 'query' END AS query
FROM unpacked

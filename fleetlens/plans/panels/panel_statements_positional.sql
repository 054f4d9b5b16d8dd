-- The same panel with each field filtered on its own and lined up by position.
WITH lists AS (
    SELECT host, list(COLUMNS(* EXCLUDE (host, n)) ORDER BY n)
    FROM {{newest_statement_numbers}}
    GROUP BY host
), lined_up AS (
    SELECT host, generate_subscripts(query, 1) AS n,
           unnest(list_filter(COLUMNS(* EXCLUDE (host)), lambda x: x IS NOT NULL))
    FROM lists
)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY cpu DESC NULLS FIRST, n)::INT AS pos,
       * EXCLUDE (host, n)
FROM lined_up
WHERE query IS NOT NULL
QUALIFY pos <= 20

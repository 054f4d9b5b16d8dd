-- The 20 statements per host with the greatest share of execution time.
SELECT host, row_number() OVER (PARTITION BY host ORDER BY cpu DESC NULLS FIRST, n)::INT AS pos,
       * EXCLUDE (host, n)
FROM {{newest_statement_numbers}}
WHERE query IS NOT NULL
QUALIFY pos <= 20

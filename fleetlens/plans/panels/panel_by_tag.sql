-- The 50 longest statements per host, from items found by tag.
SELECT host, row_number() OVER (PARTITION BY host ORDER BY duration DESC, query)::INT AS pos,
       query, duration, count(*) AS cnt
FROM {{tagged_pairs}}
WHERE same_statement
GROUP BY host, query, duration
QUALIFY pos <= 50

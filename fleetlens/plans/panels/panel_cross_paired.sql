-- The tag panel with every text beside every duration of its host.
SELECT host, row_number() OVER (PARTITION BY host ORDER BY duration DESC, query)::INT AS pos,
       query, duration, count(*) AS cnt
FROM {{tagged_pairs}}
GROUP BY host, query, duration
QUALIFY pos <= 50

-- The 20 longest statements per host in databases that match "ledger".
SELECT host,
       row_number() OVER (PARTITION BY host ORDER BY duration DESC NULLS FIRST, n)::INT AS pos,
       query, duration
FROM {{shown_activity}}
WHERE contains(datname, 'ledger')
QUALIFY pos <= 20

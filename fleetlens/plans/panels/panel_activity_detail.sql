-- All shown statements per host, longest first.
SELECT host,
       row_number() OVER (PARTITION BY host ORDER BY duration DESC NULLS FIRST, n)::INT AS pos,
       clock AS tm, query, duration
FROM {{shown_activity}}

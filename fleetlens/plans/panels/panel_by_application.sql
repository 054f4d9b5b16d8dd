-- The 50 longest statements per host, from items found by application.
WITH latest AS (
    SELECT host, itemid, regexp_extract_all(item_key, '(?s)\[(.*)\]', 1)[1] AS id,
           any_value(value_text ORDER BY clock DESC, seq DESC) AS text,
           any_value(value_num ORDER BY clock DESC, seq DESC) AS number
    FROM {{recent_history}}
    WHERE list_contains(applications, 'Postgres Stat Activity')
    GROUP BY ALL
)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY d.number DESC, q.text)::INT AS pos,
       q.text AS query, d.number AS duration, count(*) AS cnt
FROM latest q JOIN latest d USING (host, id)
WHERE q.text IS NOT NULL AND d.number IS NOT NULL
GROUP BY host, q.text, d.number
QUALIFY pos <= 50

-- A text and a duration sample per snapshot and statement.
WITH statements AS (
    SELECT host, clock, id, query, sum(duration) AS duration FROM {{query_groups}} GROUP BY ALL
)
SELECT host, 'pgsql.activity.query[' || id || ']' AS item_key, clock, NULL::DOUBLE AS value_num,
       query AS value_text
FROM statements
UNION ALL
SELECT host, 'pgsql.activity.duration[' || id || ']', clock, duration, NULL
FROM statements
WHERE duration IS NOT NULL

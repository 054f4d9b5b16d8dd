-- Each host's newest text per tagged item name with its newest number per tagged item name.
WITH tagged AS (
    SELECT *, regexp_extract_all(item_key, '(?s)\[(.*)\]', 1)[1] AS id
    FROM {{recent_history}}
    WHERE list_contains(tags, {'tag': 'Application', 'value': 'Postgres Stat Activity'})
), texts AS (
    SELECT DISTINCT ON (host, name) * FROM tagged WHERE value_text IS NOT NULL
    ORDER BY clock DESC, seq DESC
), numbers AS (
    SELECT DISTINCT ON (host, name) * FROM tagged WHERE value_num IS NOT NULL
    ORDER BY clock DESC, seq DESC
)
SELECT host, q.value_text AS query, d.value_num AS duration, q.id = d.id AS same_statement
FROM texts q JOIN numbers d USING (host)

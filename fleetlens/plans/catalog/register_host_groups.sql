-- Each host's environment and groups from its metadata.
WITH entries AS (
    SELECT hostid, unnest(parts) AS entry, generate_subscripts(parts, 1) AS n
    FROM (SELECT hostid, string_split(metadata, ';') AS parts FROM monitored_hosts)
), settings AS (
    SELECT hostid, trim(split_part(entry, '=', 1), ' ') AS setting,
           arg_max(trim(substr(entry, strpos(entry, '=') + 1), ' '), n) AS value
    FROM entries
    WHERE contains(entry, '=')
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT hostid, trim(unnest(string_split(value, ',')), ' ') AS host_group
    FROM settings
    WHERE setting = 'groups'
)
SELECT h.hostid, host_group, name AS host, nullif(value, '') AS env
FROM monitored_hosts h
LEFT JOIN listed g ON g.hostid = h.hostid AND host_group <> ''
LEFT JOIN settings s ON s.hostid = h.hostid AND setting = 'env'

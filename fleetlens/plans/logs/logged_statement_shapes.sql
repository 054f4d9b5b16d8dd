-- Logged statements per database, counted by their text without values.
WITH statements AS (
    SELECT *, regexp_replace(message, '^(00000: )?statement: ', '') AS whole,
           regexp_replace(whole, '(''[^'']*'')+', '?', 'g') AS no_texts,
           regexp_replace(no_texts, '(^|[^\w$.])[0-9$][\w$.]*', '\1?', 'g') AS no_numbers,
           trim(regexp_replace(no_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS spaced,
           translate(regexp_replace(spaced, '\?(, ?\?)+', '?', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shape
    FROM {{log_events}}
    WHERE source = 'postgres' AND level = 'LOG' AND regexp_matches(message, '^(00000: )?statement: ')
)
SELECT datname, shape, count(*) AS executions, count(DISTINCT host) AS hosts,
       count(DISTINCT usename) AS users, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM statements GROUP BY datname, shape

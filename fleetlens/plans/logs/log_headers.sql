-- The log lines that start an event, split into their fields.
WITH stamped AS (
    SELECT DISTINCT host, file, line_no, unnest(regexp_extract(
        line, '(?s)^\[(postgres|patroni)\] (\d{4}-\d\d-\d\d [0-2]\d:\d\d:\d\d)(.*)',
        ['source', 'stamp', 'rest']
    ))
    FROM log_lines
), forms AS (
    SELECT *, unnest(regexp_extract(
        rest,
        '(?s)^ UTC \[(\d+)\]: \[\d+-1\] app=(.*?),user=([^ ,]*),db=([^ ,]*),client=([^ ,]*)'
            || ' ([A-Z]+):  (.*)',
        ['pid', 'app', 'usename', 'datname', 'client', 'level', 'text']
    ))
    FROM stamped WHERE source = 'postgres'
    UNION ALL BY NAME
    SELECT *, unnest(regexp_extract(
        rest, '(?s)^ UTC [[:xdigit:]]+\.([[:xdigit:]]+) ([^ ,]*) ([A-Z]+):  (.*)',
        ['hexpid', 'usename', 'level', 'text']
    ))
    FROM stamped WHERE source = 'postgres'
    UNION ALL BY NAME
    SELECT *, unnest(regexp_extract(
        rest, '(?s)^,(\d{1,3}) ([A-Z]+): (.*)', ['millis', 'level', 'text']
    ))
    FROM stamped WHERE source = 'patroni'
)
SELECT host, file, line_no, source,
       try_cast(stamp || '+00' AS TIMESTAMPTZ)
           + to_milliseconds(coalesce(try_cast(millis AS INT), 0)) AS logged_at,
       level, try_cast(coalesce(pid, '0x' || hexpid) AS BIGINT) AS pid, nullif(app, '') AS app,
       nullif(usename, '') AS usename, nullif(datname, '') AS datname, nullif(client, '') AS client,
       text
FROM forms
WHERE level <> '' AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL

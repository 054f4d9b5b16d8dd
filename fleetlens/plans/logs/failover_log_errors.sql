-- Errors of a cluster's hosts within five minutes of each promotion.
WITH error_lines AS (
    SELECT scope, host, epoch(try_strptime(
        regexp_extract(line, '^\[(postgres|patroni)\] (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 2),
        '%Y-%m-%d %H:%M:%S'
    ))::BIGINT AS logged
    FROM (SELECT DISTINCT * FROM log_lines)
    JOIN (SELECT DISTINCT scope, host FROM cluster_events) USING (host)
    WHERE regexp_extract(line, ' ([A-Z]+):', 1) IN ('ERROR', 'FATAL', 'PANIC')
)
SELECT p.scope, p.host, clock, count(logged) AS errors, count(DISTINCT e.host) AS hosts_with_errors,
       min(logged) AS first_error
FROM (
    SELECT DISTINCT scope, host, clock FROM cluster_events
    WHERE scope <> '' AND action = 'on_role_change' AND role = 'master'
) p
LEFT JOIN error_lines e ON e.scope = p.scope AND logged BETWEEN clock - 300 AND clock + 300
GROUP BY ALL

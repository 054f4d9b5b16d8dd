-- Problems per environment, host group and rule.
SELECT env, host_group, rule, count(*) AS problems, count(DISTINCT host) AS hosts,
       count(*) FILTER (end_clock IS NULL) AS open_problems,
       avg(end_clock - start_clock) AS mean_seconds, max(end_clock - start_clock) AS max_seconds
FROM {{cluster_alerts}}
LEFT JOIN (SELECT DISTINCT host, env, host_group FROM {{register_host_groups}}) USING (host)
GROUP BY ALL

-- Nine series per node, with scope and version thinned to a five-minute heartbeat.
WITH RECURSIVE health AS {{collect_node_health}},
numbers AS (
    UNPIVOT health ON monitoring_state, state, cluster_unlocked,
        visible_members AS visible_cluster_members,
        failed_members AS db_port_check_failed_cluster_members
), texts AS (
    SELECT host, name, clock, value, row_number() OVER (PARTITION BY host, name ORDER BY clock) AS n
    FROM (UNPIVOT health ON monitoring_error, role, scope, version)
), walk AS (
    SELECT *, clock AS last_kept FROM texts WHERE n = 1
    UNION ALL
    SELECT t.*, if(t.value <> w.value OR t.clock - last_kept >= 300, t.clock, last_kept)
    FROM walk w JOIN texts t ON t.host = w.host AND t.name = w.name AND t.n = w.n + 1
)
SELECT host, 'patroni.' || name AS item_key, clock, value::DOUBLE AS value_num,
       NULL::VARCHAR AS value_text,
       CASE WHEN name IN ('state', 'monitoring_state') THEN if(value = 1, 'Up', 'Down') END AS label
FROM numbers
UNION ALL
SELECT host, 'patroni.' || name, clock, NULL, value, NULL
FROM walk
WHERE clock = last_kept OR name IN ('monitoring_error', 'role')

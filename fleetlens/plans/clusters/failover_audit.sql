-- Each promotion with the previous leader and the last poll that saw its host as a replica.
WITH promotions AS (
    SELECT DISTINCT scope, host, clock FROM cluster_events
    WHERE action = 'on_role_change' AND role = 'master' AND scope <> ''
), handovers AS (
    SELECT p.*, t.host AS old_leader, p.clock - t.end_clock AS handover_seconds
    FROM promotions p
    LEFT JOIN {{leader_timeline}} t ON t.scope = p.scope AND t.host <> p.host AND t.start_clock < p.clock
    QUALIFY row_number() OVER (PARTITION BY p.scope, p.host, p.clock ORDER BY t.start_clock DESC, t.host) = 1
), members AS (
    SELECT host, clock, unnest(listed) AS m, generate_subscripts(listed, 1) AS n
    FROM (SELECT *, json_extract(cluster, '$.members[*]') AS listed FROM {{readable_polls}})
), replicas AS (
    SELECT host AS witness, clock AS poll_clock, n, m ->> 'name' AS name,
           CASE WHEN json_type(m, 'lag') IN ('BIGINT', 'UBIGINT') THEN try_cast(m ->> 'lag' AS BIGINT) END AS lag_bytes,
           (m ->> 'role') = 'sync_standby' AS was_sync
    FROM members WHERE (m ->> 'role') IN ('replica', 'sync_standby')
), evidence AS (
    SELECT * FROM handovers LEFT JOIN replicas ON name = host AND clock - poll_clock BETWEEN 1 AND 600
    QUALIFY row_number() OVER (PARTITION BY scope, host, clock ORDER BY poll_clock DESC, witness, n) = 1
)
SELECT scope, host, clock, old_leader, handover_seconds, poll_clock, lag_bytes, was_sync,
       CASE WHEN poll_clock IS NULL THEN 'unobserved'
            WHEN EXISTS (FROM {{failover_candidates}} c
                         WHERE c.host = e.witness AND c.clock = e.poll_clock AND c.candidate = e.host)
            THEN 'eligible' ELSE 'ineligible' END AS verdict
FROM evidence e

-- The members that could take over at each poll.
WITH members AS (
    SELECT host, clock, (config -> 'synchronous_mode')::VARCHAR AS sync_mode, unnest(listed) AS m,
           generate_subscripts(listed, 1) AS n
    FROM (SELECT *, json_extract(cluster, '$.members[*]') AS listed FROM {{readable_polls}})
), typed AS (
    SELECT *, try_cast((m -> 'lag')::VARCHAR AS BIGINT) AS lag_bytes, m ->> 'role' AS role
    FROM members
)
SELECT host, clock, row_number() OVER (PARTITION BY host, clock ORDER BY lag_bytes, n)::INT AS pos,
       m ->> 'name' AS candidate, lag_bytes, role = 'sync_standby' AS is_sync
FROM typed
WHERE lag_bytes <= 1048576 AND (m ->> 'state') = 'running'
  AND (m -> '$.tags.nofailover')::VARCHAR IS DISTINCT FROM 'true'
  AND (role = 'sync_standby' OR (role = 'replica' AND sync_mode IS DISTINCT FROM 'true'))

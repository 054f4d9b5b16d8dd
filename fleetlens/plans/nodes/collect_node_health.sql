-- The status document or failure record of every poll.
WITH polls AS {{readable_polls}}, good AS (
    SELECT host, clock, 1 AS monitoring_state, '' AS monitoring_error,
           ((status ->> 'state') = 'running')::INT AS state,
           if(json_type(status, '$.role') = 'VARCHAR', status ->> 'role', NULL) AS role,
           if(json_type(status, '$.patroni.scope') = 'VARCHAR', status ->> '$.patroni.scope', NULL)
               AS scope,
           if(json_type(status, '$.patroni.version') = 'VARCHAR',
              status ->> '$.patroni.version', NULL) AS version,
           CASE (status -> 'cluster_unlocked')::VARCHAR WHEN 'true' THEN 1 WHEN 'false' THEN 0 END
               AS cluster_unlocked,
           json_array_length(cluster, '$.members')::INT AS visible_members,
           (visible_members - coalesce(len(list_filter(probes, lambda p: p.port_open)), 0))::INT
               AS failed_members
    FROM polls
    WHERE error IS NULL AND json_type(status, '$.state') = 'VARCHAR'
      AND json_type(cluster, '$.members') = 'ARRAY'
)
SELECT * FROM good
UNION ALL BY NAME
SELECT host, clock, 0 AS monitoring_state,
       coalesce(left(regexp_replace(error, '[''\n]', '', 'g'), 255), 'invalid response')
           AS monitoring_error
FROM polls ANTI JOIN good USING (host, clock)

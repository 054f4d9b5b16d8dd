-- Five-minute buckets in which a cluster's nodes disagree.
WITH newest AS (
    SELECT status ->> '$.patroni.scope' AS scope, clock // 300 * 300 AS bucket, config_json,
           status ->> '$.patroni.version' AS version
    FROM {{readable_polls}}
    WHERE config_json IS NOT NULL AND json_type(status, '$.patroni.scope') = 'VARCHAR'
    QUALIFY clock = max(clock) OVER (PARTITION BY scope, bucket, host)
)
SELECT scope, bucket, count(*) AS hosts, count(DISTINCT config_json) AS configs,
       count(DISTINCT version) AS versions
FROM newest
GROUP BY ALL
HAVING configs > 1 OR versions > 1

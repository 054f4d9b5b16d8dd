-- Seconds up, down and unknown per node.
WITH spans AS (
    SELECT host, state,
           coalesce(lead(clock) OVER (PARTITION BY host ORDER BY clock), max(clock) OVER ()) - clock
               AS lasts
    FROM {{collect_node_health}}
)
SELECT host, sum(if(state = 1, least(lasts, 600), 0))::BIGINT AS up_seconds,
       sum(if(state = 0, least(lasts, 600), 0))::BIGINT AS down_seconds,
       sum(lasts)::BIGINT - up_seconds - down_seconds AS unknown_seconds,
       100 * up_seconds / nullif(up_seconds + down_seconds, 0) AS up_percent
FROM spans
GROUP BY host

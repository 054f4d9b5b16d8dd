-- Runs of masters' polls in synchronous mode without a running synchronous standby.
WITH evaluations AS (
    SELECT status ->> '$.patroni.scope' AS scope, clock,
           (config -> 'synchronous_mode')::VARCHAR = 'true' AND len([
               m FOR m IN json_extract(cluster, '$.members[*]')
               IF (m ->> 'role') = 'sync_standby' AND (m ->> 'state') = 'running']) = 0 AS exposed
    FROM {{readable_polls}}
    WHERE error IS NULL AND (status ->> 'state') = 'running' AND (status ->> 'role') = 'master'
      AND json_type(status, '$.patroni.scope') = 'VARCHAR'
      AND json_type(cluster, '$.members') = 'ARRAY' AND json_type(config) = 'OBJECT'
), clocks AS (
    SELECT scope, clock, count(*) FILTER (exposed) AS polls FROM evaluations WHERE scope <> '' GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (polls = 0) OVER w AS run, lead(clock) OVER w AS next_clock
    FROM clocks WINDOW w AS (PARTITION BY scope ORDER BY clock)
)
SELECT scope, min(clock) AS start_clock, last(next_clock ORDER BY clock) AS end_clock,
       sum(polls)::BIGINT AS polls
FROM runs WHERE polls > 0 GROUP BY scope, run

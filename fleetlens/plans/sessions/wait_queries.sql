-- Non-idle sessions of every snapshot, longest running first.
SELECT host, clock,
       row_number() OVER (
           PARTITION BY host, clock ORDER BY query_start NULLS FIRST, pid
       )::INT AS pos,
       (clock * 1000000 - epoch_us(query_start)) / 1e6 AS runtime,
       datname, usename, wait_event, wait_event_type, query
FROM {{active_sessions}}

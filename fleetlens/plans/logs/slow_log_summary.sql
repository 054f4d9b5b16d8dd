-- Logged durations of five seconds or more per host, database and hour.
SELECT host, datname, to_timestamp(epoch_ms(logged_at) // 3600000 * 3600) AS hour_start,
       count(*) AS slow_count, sum(ms) AS total_ms, max(ms) AS max_ms
FROM (
    SELECT *,
           try_cast(regexp_extract(text, '^(00000: )?duration: (\d+(\.\d+)?) ms', 2) AS DOUBLE)
               AS ms
    FROM {{log_headers}}
)
WHERE source = 'postgres' AND level = 'LOG' AND ms >= 5000
GROUP BY ALL

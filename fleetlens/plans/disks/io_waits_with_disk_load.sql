-- Each snapshot's IO waiters and the busiest disk of the last ten minutes' newest poll.
WITH waiters AS (
    SELECT host, clock, count(DISTINCT pid) FILTER (wait_event_type = 'IO') AS io_waiters
    FROM session_snapshots
    GROUP BY ALL
)
SELECT s.*, d.clock AS disk_clock, device, value / 10 AS busy_percent
FROM waiters s
LEFT JOIN {{disk_readings}} d
       ON d.host = s.host AND field = 10 AND d.clock <= s.clock AND d.clock > s.clock - 600
QUALIFY row_number() OVER (
    PARTITION BY s.host, s.clock ORDER BY d.clock DESC, value DESC, device
) = 1

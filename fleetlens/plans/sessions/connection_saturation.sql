-- Client connections per host and day against a limit of 110.
WITH counts AS (
    SELECT host, clock, count(DISTINCT pid) FILTER (backend_type = 'client backend') AS clients
    FROM session_snapshots
    GROUP BY ALL
)
SELECT host, make_timestamp(clock * 1000000)::DATE AS day, count(*) AS snapshots,
       max(clients) AS peak, first(clock ORDER BY clients DESC, clock) AS peak_clock,
       avg(100 * clients / 110) AS avg_percent, count(*) FILTER (clients >= 100) AS saturated
FROM counts
GROUP BY ALL

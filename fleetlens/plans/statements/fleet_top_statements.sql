-- The 50 costliest statement texts over the hosts' newest snapshots.
WITH texts AS (
    SELECT query, count(DISTINCT host) AS hosts, sum(calls)::BIGINT AS calls,
           sum(total_exec_time) AS total_ms
    FROM (
        SELECT DISTINCT * FROM statement_stats QUALIFY clock = max(clock) OVER (PARTITION BY host)
    )
    WHERE query IS NOT NULL
    GROUP BY query
)
SELECT row_number() OVER (ORDER BY round(total_ms, 3) DESC, query)::INT AS pos, *,
       total_ms / nullif(calls, 0) AS mean_ms,
       100 * total_ms / nullif(sum(total_ms) OVER (), 0) AS percent
FROM texts
QUALIFY pos <= 50

-- The 50 statements with the greatest mean time in every snapshot.
WITH counted AS (
    SELECT DISTINCT host, clock, query AS text, total_exec_time AS spent, calls, mean_exec_time
    FROM statement_stats
    WHERE NOT regexp_full_match(lower(query), 'begin|commit|end|rollback|set')
), ranked AS (
    SELECT *, 100 * spent / nullif(sum(spent) OVER (PARTITION BY host, clock), 0) AS share,
           row_number() OVER (
               PARTITION BY host, clock ORDER BY mean_exec_time DESC, text, spent, calls
           )::INT AS pos
    FROM counted
)
SELECT host, clock, pos, round(printf('%.14e', share)::DECIMAL(38, 18), 2)::DOUBLE AS percent,
       round_even(spent, 0) AS total, calls,
       round(printf('%.14e', mean_exec_time)::DECIMAL(38, 18), 2)::DOUBLE AS mean,
       lower(text) AS query
FROM ranked
WHERE pos <= 50

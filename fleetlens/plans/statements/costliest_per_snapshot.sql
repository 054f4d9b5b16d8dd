-- The 50 statements with the greatest total time in every snapshot, and their share of it.
SELECT *,
       100 * total_exec_time / nullif(sum(total_exec_time) OVER (PARTITION BY host, clock), 0)
           AS share,
       row_number() OVER (
           PARTITION BY host, clock ORDER BY total_exec_time DESC, queryid, dbid, userid
       )::INT AS pos
FROM (SELECT DISTINCT * FROM statement_stats)
QUALIFY pos <= 50

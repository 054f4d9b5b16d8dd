-- The objects of every statement dump.
SELECT host, clock, pos, query, calls, round_even(min_exec_time, 0) AS _min,
       round_even(mean_exec_time, 0) AS _avg, round_even(max_exec_time, 0) AS _max,
       ("rows" // nullif(calls, 0))::DOUBLE AS _rows, round_even(total_exec_time, 0) AS _time,
       share AS _cpu
FROM {{costliest_per_snapshot}}

-- The costliest statements in whole numbers, by way of 15 digits and two decimal places.
SELECT host, clock, pos, query, calls, whole[1] AS min_calls, whole[2] AS avg_calls,
       whole[3] AS max_calls, "rows" // nullif(calls, 0) AS rows_ret, whole[4] AS total_time,
       whole[5] AS percentage_cpu
FROM (
    SELECT *, list_transform(
        [min_exec_time, mean_exec_time, max_exec_time, total_exec_time, share],
        lambda x: round(round(printf('%.14e', x)::DECIMAL(38, 18), 2))::BIGINT
    ) AS whole
    FROM {{costliest_per_snapshot}}
)

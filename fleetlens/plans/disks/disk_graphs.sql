-- Ten-minute points of the four graphs of each device.
WITH curves (field, series, graphs) AS (
    VALUES (1, 'read_ops', ['ops', 'overview']), (5, 'write_ops', ['ops', 'overview']),
           (2, 'read_merged', ['merged', 'overview']), (6, 'write_merged', ['merged', 'overview']),
           (3, 'read_bytes', ['bytes', 'overview']), (7, 'write_bytes', ['bytes', 'overview']),
           (9, 'io_active', ['overview'])
)
SELECT host, device, graph, series, clock // 600 * 600 AS bucket, count(*) AS points,
       min(value) FILTER (graph = 'overview') AS min_value, avg(value) AS avg_value,
       max(value) FILTER (graph = 'overview') AS max_value
FROM {{disk_readings}}
JOIN (SELECT field, series, unnest(graphs) AS graph FROM curves) USING (field)
GROUP BY ALL

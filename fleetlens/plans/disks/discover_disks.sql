-- The real devices of every poll.
SELECT host, clock, len(names)::INT AS device_count,
       coalesce(array_to_string(names, ','), '') AS devices,
       to_json({'data': list_transform(names, lambda name: {'{#DEVICENAME}': name})})::VARCHAR
           AS document
FROM (
    SELECT host, clock, list_filter(
        list(DISTINCT device ORDER BY device), lambda name: NOT regexp_matches(name, 'sr|loop|ram')
    ) AS names
    FROM disk_lines
    GROUP BY host, clock
)

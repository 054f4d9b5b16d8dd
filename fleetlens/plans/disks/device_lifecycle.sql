-- When each real device was seen, and what has become of it.
SELECT host, device, min(clock) AS first_seen, max(clock) AS last_seen,
       count(DISTINCT clock) AS polls,
       CASE WHEN max(clock) = max(max(clock)) OVER (PARTITION BY host) THEN 'present'
            WHEN max(max(clock)) OVER () - max(clock) > 1209600 THEN 'expired'
            ELSE 'lost' END AS status
FROM disk_lines
GROUP BY host, device
QUALIFY NOT regexp_matches(device, 'sr|loop|ram')

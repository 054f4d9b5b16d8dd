-- All columns of the non-idle sessions.
SELECT DISTINCT host, clock, pid, * EXCLUDE (host, clock, pid)
FROM session_snapshots
WHERE state <> 'idle'

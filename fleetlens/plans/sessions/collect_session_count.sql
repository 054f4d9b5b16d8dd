-- Sessions with a state in every snapshot.
SELECT host, clock, 'pgsql.pg_stat_activity.sessions[]' AS item_key, count(state) AS sessions
FROM (SELECT DISTINCT * FROM session_snapshots)
GROUP BY host, clock

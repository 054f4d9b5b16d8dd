-- Connections per database, user and state in every snapshot.
SELECT host, clock,
       row_number() OVER (
           PARTITION BY host, clock ORDER BY count(*) DESC, datname, usename, state
       )::INT AS pos,
       datname, usename, state, count(*) AS count
FROM (SELECT DISTINCT * FROM session_snapshots)
GROUP BY host, clock, datname, usename, state

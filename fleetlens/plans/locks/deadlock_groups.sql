-- Processes that reach each other through waits.
WITH reached AS {{wait_paths}}
SELECT a.host, a.clock, a.waiter AS pid, min(a.other) AS group_pid, count(*)::INT AS group_size
FROM reached a
JOIN reached b
  ON b.host = a.host AND b.clock = a.clock AND b.waiter = a.other AND b.other = a.waiter
GROUP BY ALL

-- Waiting processes with the processes at the head of their chains.
WITH reached AS {{wait_paths}}
SELECT p.host, p.clock, p.waiter AS pid, p.other AS root_pid, p.depth
FROM reached p ANTI JOIN reached w ON w.host = p.host AND w.clock = p.clock AND w.waiter = p.other

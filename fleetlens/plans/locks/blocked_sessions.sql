-- Conflicting locks with the sessions on both sides.
WITH sessions AS (SELECT DISTINCT * FROM session_snapshots)
SELECT p.host, p.clock, w.pid AS blocked_pid, w.usename AS blocked_user,
       w.client_addr AS blocked_client_addr, w.client_hostname AS blocked_client_hostname,
       w.client_port AS blocked_client_port, w.application_name AS blocked_application_name,
       w.wait_event_type AS blocked_wait_event_type, w.wait_event AS blocked_wait_event,
       w.query AS blocked_statement, w.xact_start AS blocked_xact_start,
       o.pid AS blocking_pid, o.usename AS blocking_user, o.client_addr AS blocking_user_addr,
       o.client_hostname AS blocking_client_hostname, o.client_port AS blocking_client_port,
       o.application_name AS blocking_application_name,
       o.wait_event_type AS blocking_wait_event_type, o.wait_event AS blocking_wait_event,
       o.query AS current_statement_in_blocking_process, o.xact_start AS blocking_xact_start
FROM {{lock_pairs}} p
JOIN sessions w ON w.host = p.host AND w.clock = p.clock AND w.pid = p.waiter
JOIN sessions o ON o.host = p.host AND o.clock = p.clock AND o.pid = p.other

-- The items of registered hosts.
SELECT i.*, h.name AS host, h.ip FROM metric_items i JOIN monitored_hosts h USING (hostid)

-- Each waiting lock row with each row of another process on the same object.
WITH locks AS (
    SELECT DISTINCT host, clock, pid, granted, mode,
           json_array(locktype, database, relation, page, tuple, virtualxid, transactionid,
                      classid, objid, objsubid)::VARCHAR AS target,
           locktype, database, relation
    FROM lock_snapshots
)
SELECT host, clock, target, w.locktype, w.database, w.relation, w.pid AS waiter, o.pid AS other,
       o.granted
FROM locks w JOIN locks o USING (host, clock, target)
WHERE NOT w.granted AND w.pid <> o.pid

-- The numeric samples that have a limit, and whether they lie beyond it.
WITH limits (item_key, direction, threshold) AS (
    VALUES ('pgsql.connections.percent', 'above', 90::DOUBLE), ('pgsql.bloat.ratio', 'above', 0.2),
           ('pgsql.replication.lag', 'above', 300), ('pgsql.oldest.xid_age', 'above', 18000000),
           ('pgsql.oldest.query_time', 'above', 18000),
           ('pgsql.oldest.transaction_time', 'above', 18000),
           ('pgsql.prepared.oldest', 'above', 60),
           ('pgsql.checkpoint.wal_per_hour', 'above', 12), ('pgsql.archive.backlog', 'above', 2),
           ('pgsql.cache.hit', 'below', 80), ('vfs.percent_free', 'below', 10),
           ('vfs.inode_percent_free', 'below', 10), ('pgsql.uptime', 'below', 600),
           ('system.uptime', 'below', 300)
)
SELECT host, item_key, clock, value_num, direction, threshold,
       if(direction = 'above', value_num > threshold, value_num < threshold) AS breached
FROM {{first_sent_samples}} JOIN limits USING (item_key)
WHERE value_num IS NOT NULL

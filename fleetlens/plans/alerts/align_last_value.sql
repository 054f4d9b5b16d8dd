-- Replication lag with the last known share of connections in use.
WITH numbers AS (SELECT * FROM {{first_sent_samples}} WHERE value_num IS NOT NULL)
SELECT l.host, l.clock, l.value_num AS left_value,
       r.clock AS right_clock, r.value_num AS right_value
FROM (SELECT * FROM numbers WHERE item_key = 'pgsql.replication.lag') l
ASOF LEFT JOIN (SELECT * FROM numbers WHERE item_key = 'pgsql.connections.percent') r
    ON l.host = r.host AND l.clock >= r.clock

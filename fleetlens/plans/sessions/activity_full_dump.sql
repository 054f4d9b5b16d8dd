-- Every session numbered within its snapshot, with times as text.
SELECT host, clock, row_number() OVER (PARTITION BY host, clock ORDER BY pid)::INT AS id, pid,
       * EXCLUDE (host, clock, pid) REPLACE (
           make_timestamp(epoch_us(backend_start)) || '+00' AS backend_start,
           make_timestamp(epoch_us(xact_start)) || '+00' AS xact_start,
           make_timestamp(epoch_us(query_start)) || '+00' AS query_start,
           make_timestamp(epoch_us(state_change)) || '+00' AS state_change
       )
FROM (SELECT DISTINCT * FROM session_snapshots)

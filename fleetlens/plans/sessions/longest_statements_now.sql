-- The detail panel over the stored dumps together with one dump per session snapshot.
WITH dump_items AS (
    SELECT host, arg_min(name, itemid) AS name FROM {{registered_items}}
    WHERE item_key = 'pgsql.pg_stat_activity.dump[]' GROUP BY host
), collected AS (
    SELECT DISTINCT host, name, clock FROM session_snapshots JOIN dump_items USING (host)
), newest AS (
    SELECT *, (SELECT max(clock) FROM (SELECT clock FROM item_history UNION ALL SELECT clock FROM collected)) AS as_of
    FROM (FROM collected UNION ALL BY NAME
          SELECT host, name, clock, seq, lower(value_text) AS dump
          FROM item_history JOIN {{registered_items}} USING (itemid))
    WHERE name = 'PostgreSQL: pg_stat_activity dump'
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY clock DESC, seq DESC NULLS FIRST) = 1
), stored_objects AS (
    SELECT host, clock, as_of, unnest(objects) AS o, generate_subscripts(objects, 1) AS n
    FROM (SELECT *, json_extract(CASE WHEN json_valid(dump) THEN dump END, '$[*]') AS objects FROM newest)
), statements AS (
    SELECT host, clock, as_of, n, o ->> 'query' AS query, 'stored' AS origin,
           coalesce(
               (as_of * 1000000 - epoch_us(try_cast(upper(o ->> 'query_start') AS TIMESTAMPTZ))) / 1e6,
               try_cast((o -> 'duration')::VARCHAR AS DOUBLE) + (as_of - clock)
           ) AS duration
    FROM stored_objects
    WHERE regexp_matches(o ->> 'query', '^(select|with|insert|update|delete|create|drop)')
    UNION ALL
    SELECT DISTINCT host, clock, as_of, pid,
           translate(query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'collected',
           (clock * 1000000 - epoch_us(query_start)) / 1e6 + (as_of - clock)
    FROM newest JOIN session_snapshots USING (host, clock)
    WHERE seq IS NULL AND regexp_matches(lower(query), '^(select|with|insert|update|delete|create)')
)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY duration DESC NULLS FIRST, n)::INT AS pos,
       clock AS tm, query, duration, origin
FROM statements WHERE clock > as_of - 600

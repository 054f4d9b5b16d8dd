-- The verdict on every pushed sample.
WITH judged AS (
    SELECT seq, clock, itemid,
           CASE WHEN seq > min(seq) OVER (PARTITION BY host, item_key, clock) THEN 'repeat'
                WHEN host NOT IN (SELECT name FROM monitored_hosts) THEN 'unknown_host'
                WHEN itemid IS NULL THEN 'unknown_item'
                WHEN value_type = 'FLOAT' THEN if(value_num IS NULL, 'bad_value', 'numeric')
                WHEN value_type = 'UNSIGNED' THEN if(value_num >= 0, 'numeric', 'bad_value')
                ELSE if(value_text IS NULL, 'bad_value', 'text') END AS verdict
    FROM agent_samples
    LEFT JOIN (SELECT DISTINCT ON (host, item_key) * FROM {{registered_items}} ORDER BY itemid)
        USING (host, item_key)
)
SELECT seq, verdict, if(verdict = 'repeat', NULL, itemid) AS itemid,
       make_timestamp(clock * 1000000)::DATE AS day
FROM judged

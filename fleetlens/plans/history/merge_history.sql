-- The stored history with the feed laid over it.
WITH sent AS (
    SELECT itemid, clock, seq, value_num, value_text
    FROM {{first_sent_samples}}
    JOIN (SELECT DISTINCT ON (host, item_key) * FROM {{registered_items}} ORDER BY itemid)
        USING (host, item_key)
    WHERE value_num IS NOT NULL OR value_text IS NOT NULL
)
SELECT itemid, clock, if(s.seq IS NULL, t.value_num, s.value_num) AS value_num,
       if(s.seq IS NULL, t.value_text, s.value_text) AS value_text,
       CASE WHEN t.seq IS NULL THEN 'inserted' WHEN s.seq IS NULL THEN 'kept'
            WHEN s.value_num IS NOT DISTINCT FROM t.value_num
             AND s.value_text IS NOT DISTINCT FROM t.value_text THEN 'unchanged'
            ELSE 'updated' END AS change
FROM {{last_stored_rows}} t FULL JOIN sent s USING (itemid, clock)

-- Changes, and unchanged values five minutes after the last kept one.
WITH RECURSIVE samples AS MATERIALIZED (
    SELECT host, item_key, clock, value_num, value_text,
           row_number() OVER (PARTITION BY host, item_key ORDER BY clock) AS n
    FROM {{first_sent_samples}}
    WHERE value_num IS NOT NULL OR value_text IS NOT NULL
), walk AS (
    SELECT *, clock AS last_kept FROM samples WHERE n = 1
    UNION ALL
    SELECT s.*, if(s.clock - last_kept >= 300 OR s.value_num IS DISTINCT FROM w.value_num
                   OR s.value_text IS DISTINCT FROM w.value_text, s.clock, last_kept)
    FROM walk w JOIN samples s ON s.host = w.host AND s.item_key = w.item_key AND s.n = w.n + 1
)
SELECT * EXCLUDE (n, last_kept) FROM walk WHERE clock = last_kept

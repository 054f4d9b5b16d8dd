-- Whether each sample changed, and its growth per second.
SELECT host, item_key, clock,
       lag(clock) OVER w IS NOT NULL AND (value_num IS DISTINCT FROM lag(value_num) OVER w
                                          OR value_text IS DISTINCT FROM lag(value_text) OVER w)
           AS changed,
       CASE WHEN value_num >= lag(value_num) OVER w
            THEN (value_num - lag(value_num) OVER w) / (clock - lag(clock) OVER w) END AS rate
FROM {{first_sent_samples}}
WHERE value_num IS NOT NULL OR value_text IS NOT NULL
WINDOW w AS (PARTITION BY host, item_key ORDER BY clock)

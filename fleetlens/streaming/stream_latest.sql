-- The newest value of every series.
SELECT host, item_key, clock, seq, value_num, value_text
FROM agent_samples
WHERE value_num IS NOT NULL OR value_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host, item_key ORDER BY clock DESC, seq) = 1

-- The feed without repeats.
SELECT * FROM agent_samples QUALIFY seq = min(seq) OVER (PARTITION BY host, item_key, clock)

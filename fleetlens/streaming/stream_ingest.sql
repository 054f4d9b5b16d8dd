-- The samples that came on time, without repeats.
WITH on_time AS {{on_time_samples}}, agent_samples AS (SELECT * FROM on_time)
SELECT host, item_key, clock, seq, received, value_num, value_text FROM {{first_sent_samples}}

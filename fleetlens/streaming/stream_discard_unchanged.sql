-- The changes and heartbeats among the samples that came on time.
WITH on_time AS {{on_time_samples}}, agent_samples AS (SELECT * FROM on_time)
SELECT * FROM {{feed_thinned}}

-- Samples more than four standard deviations from their gauge's earlier mean.
WITH models AS (
    SELECT itemid, host, item_key, avg(value_num) AS baseline, stddev_samp(value_num) AS deviation
    FROM {{last_stored_rows}} JOIN {{registered_items}} USING (itemid)
    WHERE coalesce(len(steps), 0) = 0 AND clock < (SELECT min(clock) FROM agent_samples)
    GROUP BY ALL
    HAVING count(value_num) >= 20 AND count(DISTINCT value_num) > 1
)
SELECT host, item_key, clock, value_num, baseline, deviation,
       (value_num - baseline) / deviation AS score
FROM {{first_sent_samples}}
JOIN (SELECT DISTINCT ON (host, item_key) * FROM models ORDER BY itemid) USING (host, item_key)
WHERE abs(score) > 4

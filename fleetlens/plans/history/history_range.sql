-- A week of the numbers of items tagged as database items.
SELECT seq, host, name AS item_name, itemid, clock, value_num
FROM item_history JOIN {{registered_items}} USING (itemid)
WHERE (SELECT max(clock) FROM item_history) - clock BETWEEN 3600 AND 604800
  AND value_num IS NOT NULL AND list_contains(tags, {'tag': 'Application', 'value': 'Database'})

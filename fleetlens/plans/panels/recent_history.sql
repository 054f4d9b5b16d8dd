-- The last ten minutes of history with its items.
SELECT *
FROM (SELECT *, max(clock) OVER () AS as_of FROM item_history)
JOIN {{registered_items}} USING (itemid)
WHERE clock > as_of - 600

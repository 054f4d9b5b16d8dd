-- The stored history without repeats.
SELECT * FROM item_history QUALIFY seq = max(seq) OVER (PARTITION BY itemid, clock)

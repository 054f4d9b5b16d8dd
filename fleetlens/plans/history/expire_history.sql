-- How many rows of each item its retention keeps.
WITH judged AS (
    SELECT itemid, clock,
           hostid IS NOT NULL
               AND coalesce(clock >= max(clock) OVER () - history_seconds, true) AS kept
    FROM item_history LEFT JOIN metric_items USING (itemid)
)
SELECT itemid, count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_removed,
       min(clock) FILTER (kept) AS oldest_kept
FROM judged
GROUP BY itemid

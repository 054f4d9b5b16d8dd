-- What the imported history holds per kind and day.
SELECT if(value_num IS NULL, 'text', 'numeric') AS kind,
       make_timestamp(clock * 1000000)::DATE AS day,
       count(*) AS row_count, count(DISTINCT itemid) AS item_count, min(seq) AS min_seq,
       max(seq) AS max_seq, coalesce(sum(length(value_text)), 0)::BIGINT AS text_chars
FROM item_history
GROUP BY ALL

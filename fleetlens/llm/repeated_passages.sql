WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS pos, len(words) AS n_words
    FROM split),
windows AS (
    SELECT *, CASE WHEN pos + 35 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS wording
    FROM words),
repeats AS (SELECT *, count(wording) OVER (PARTITION BY wording) > 1 AS repeats FROM windows),
judged AS MATERIALIZED (
    SELECT row_id, word, pos, bool_or(repeats) OVER (
        PARTITION BY row_id ORDER BY pos ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats),
runs AS (
    SELECT row_id, min(pos) AS first_word, count(*) AS n_words
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY row_id ORDER BY pos) AS run
          FROM judged WHERE removed)
    GROUP BY row_id, run),
cut AS (
    SELECT row_id, sum(n_words)::BIGINT AS n_removed,
           list({'first_word': first_word, 'n_words': n_words} ORDER BY first_word) AS spans
    FROM runs GROUP BY row_id),
kept AS (
    SELECT row_id, string_agg(word, ' ' ORDER BY pos) AS text FROM judged WHERE NOT removed GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(spans, []) AS spans
FROM split LEFT JOIN cut USING (row_id) LEFT JOIN kept USING (row_id)

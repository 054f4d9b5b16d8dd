-- Events with their continuation lines.
WITH headers AS {{log_headers}}, numbered AS (
    SELECT host, file, line_no, coalesce(text, line) AS text,
           max(h.line_no) OVER (PARTITION BY host, file ORDER BY line_no) AS event_line
    FROM (SELECT DISTINCT * FROM log_lines WHERE line IS NOT NULL)
    LEFT JOIN headers h USING (host, file, line_no)
), messages AS (
    SELECT host, file, event_line, string_agg(text, chr(10) ORDER BY line_no) AS message
    FROM numbered
    GROUP BY ALL
)
SELECT h.* EXCLUDE (text), message
FROM headers h JOIN messages m ON m.host = h.host AND m.file = h.file AND event_line = line_no

-- The lines of clock reports that mention synchronization.
SELECT *
FROM (
    SELECT host, clock, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split(value_text, chr(10)) AS parts FROM {{first_sent_samples}})
    WHERE item_key = 'timedatectl.output'
)
WHERE contains(line, 'synchronized')

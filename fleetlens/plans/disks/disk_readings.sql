-- The gauge or rate of each field, by its number, on every valid line of a real device.
WITH split AS (
    SELECT DISTINCT host, device, clock, regexp_extract_all(line, '\S+')[1:11] AS words
    FROM disk_lines
    WHERE NOT regexp_matches(device, 'sr|loop|ram')
), fields AS (
    SELECT host, device, clock, generate_subscripts(words, 1) AS field,
           try_cast(unnest(words) AS BIGINT) AS number
    FROM split
    WHERE 11 = len(list_filter(
        words, lambda word: regexp_full_match(word, '\d+') AND try_cast(word AS BIGINT) IS NOT NULL
    ))
)
SELECT host, device, clock, field,
       CASE WHEN field = 9 THEN number
            ELSE (number - lag(number) OVER w) / (clock - lag(clock) OVER w)
                 * if(field IN (3, 7), 512, 1) END AS value
FROM fields
WINDOW w AS (PARTITION BY host, device, field ORDER BY clock)
QUALIFY value >= 0

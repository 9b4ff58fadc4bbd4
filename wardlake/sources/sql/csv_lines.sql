-- The non-empty lines of the CSV files as lists of fields; line 0 is the header.
WITH split AS (
    SELECT file_id, feed,
           [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^\n])+\n?')] AS lines
    FROM feed_files
    WHERE feed IN ('patients', 'admissions')
),
numbered AS (
    SELECT file_id, feed, unnest(filled) AS line, generate_subscripts(filled, 1) - 1 AS line_number
    FROM (SELECT *, [line FOR line IN lines IF line <> ''] AS filled FROM split)
)
SELECT file_id, feed, line_number,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM numbered

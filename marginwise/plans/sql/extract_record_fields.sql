-- Each record of a delivery with its fields, unquoted, and whether it is blank or malformed.
SELECT record_id, file_name, header, regexp_full_match(record_text, '\s*') AS is_blank,
       len(written) > len(header)
           OR NOT regexp_full_match(record_text || ',',
                                    '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*')
           AS is_malformed,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN written] AS fields
FROM (
    SELECT *, string_split(header_line, ',') AS header,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM extract_records
    JOIN extract_files USING (file_name)
    WHERE header_line IS NOT NULL
)

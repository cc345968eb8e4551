-- One row per well-formed record and header field: its text, and that text as numbers.
SELECT record_id, file_name, position, column_name, text,
       CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END AS whole,
       regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
       CASE WHEN is_number THEN try_cast(text AS DECIMAL(18, 2)) END AS money
FROM (
    SELECT *, header[position] AS column_name,
           CASE WHEN fields[position] NOT IN (FROM missing_markers)
                THEN fields[position] END AS text
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM extract_record_fields)
    WHERE NOT is_blank AND NOT is_malformed
)

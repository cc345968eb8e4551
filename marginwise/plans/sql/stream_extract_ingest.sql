WITH readable AS (
    SELECT record_id,
           max(whole) FILTER (column_name = 'vendor_no') AS vendor_no,
           max(whole) FILTER (column_name = 'brand') AS brand,
           max(whole) FILTER (column_name = 'sales_quantity') AS sales_quantity,
           (max(money) FILTER (column_name = 'sales_dollars'))::DOUBLE AS sales_dollars
    FROM extract_values
    GROUP BY record_id
    HAVING NOT bool_or(text IS NOT NULL AND (
        column_name IN ('store', 'brand', 'vendor_no', 'sales_quantity') AND whole IS NULL
        OR column_name IN ('sales_price', 'sales_dollars', 'excise_tax') AND money IS NULL))
)
SELECT record_id,
       CASE WHEN is_blank THEN 'blank' WHEN is_malformed THEN 'malformed'
            WHEN readable.record_id IS NULL THEN 'bad_number' ELSE 'loaded' END AS status,
       readable.* EXCLUDE (record_id)
FROM extract_record_fields
LEFT JOIN readable USING (record_id)
WHERE file_name = 'Store-Sales.csv'

SELECT 'vendor_name' AS field, vendor_name AS value,
       dense_rank() OVER (ORDER BY vendor_name) AS rank
FROM exact_summary
UNION
SELECT 'brand', brand::VARCHAR, dense_rank() OVER (ORDER BY brand) FROM exact_summary

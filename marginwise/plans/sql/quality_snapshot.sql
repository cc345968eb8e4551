SELECT dataset, count(brand) AS row_count,
       count(DISTINCT vendor_number) AS vendors, count(DISTINCT brand) AS brands,
       coalesce(sum(total_sales_dollars), 0)::DOUBLE AS total_sales_dollars,
       coalesce(sum(total_purchase_dollars), 0)::DOUBLE AS total_purchase_dollars
FROM (VALUES ('summary'), ('analysis')) names(dataset)
LEFT JOIN (
    SELECT 'summary' AS dataset, * FROM exact_summary
    UNION ALL
    SELECT 'analysis', * FROM exact_profitable
) USING (dataset)
GROUP BY dataset

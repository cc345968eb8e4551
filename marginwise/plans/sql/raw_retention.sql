SELECT table_name, if(dated < '2025-01-01', 'archive', 'live') AS zone,
       date_trunc('month', dated)::DATE AS month_start, count(*) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(dollars), 0)::DOUBLE AS total_dollars
FROM (
    SELECT 'purchases' AS table_name, coalesce(purchase_date, loaded_at::DATE) AS dated,
           quantity, dollars
    FROM purchases
    UNION ALL
    SELECT 'store_sales', coalesce(sales_date, loaded_at::DATE), sales_quantity, sales_dollars
    FROM store_sales
    UNION ALL
    SELECT 'vendor_invoice', coalesce(invoice_date, loaded_at::DATE), quantity, dollars
    FROM vendor_invoice
)
GROUP BY ALL

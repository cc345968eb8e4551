WITH movements AS (
    SELECT vendor_number, purchase_date AS day, quantity, dollars
    FROM purchases WHERE purchase_price > 0
    UNION ALL BY NAME
    SELECT vendor_no AS vendor_number, sales_date AS day, sales_quantity, sales_dollars
    FROM store_sales
    UNION ALL BY NAME
    SELECT vendor_number, invoice_date AS day, freight FROM vendor_invoice
), months AS (
    SELECT vendor_number, date_trunc('month', day)::DATE AS month_start,
           coalesce(sum(quantity), 0)::BIGINT AS purchase_quantity,
           coalesce(sum(dollars), 0)::DOUBLE AS purchase_dollars,
           coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity,
           coalesce(sum(sales_dollars), 0)::DOUBLE AS sales_dollars,
           coalesce(sum(freight), 0)::DOUBLE AS freight
    FROM movements
    WHERE vendor_number IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *, sales_dollars - purchase_dollars AS gross_profit,
       coalesce(sum(sales_quantity) OVER so_far / nullif(sum(purchase_quantity) OVER so_far, 0), 0)
           AS turnover_to_date
FROM months
WINDOW so_far AS (PARTITION BY vendor_number ORDER BY month_start)

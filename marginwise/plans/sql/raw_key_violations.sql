SELECT *
FROM (
    SELECT 'purchase_prices' AS table_name, vendor_number, brand AS second_key,
           count(*) AS row_count, count(DISTINCT (price, purchase_price)) AS versions
    FROM purchase_prices
    GROUP BY ALL
    UNION ALL
    SELECT 'vendor_invoice', vendor_number, po_number,
           count(*), count(DISTINCT (quantity, dollars, freight))
    FROM vendor_invoice
    GROUP BY ALL
)
WHERE row_count > 1 AND vendor_number IS NOT NULL AND second_key IS NOT NULL

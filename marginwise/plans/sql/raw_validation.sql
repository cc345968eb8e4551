WITH flags(table_name, no_key, no_value, bad_price, mismatch) AS (
    SELECT 'purchases', vendor_number IS NULL OR brand IS NULL,
           purchase_price + quantity + dollars IS NULL,
           purchase_price <= 0, dollars <> purchase_price * quantity
    FROM purchases
    UNION ALL
    SELECT 'purchase_prices', vendor_number IS NULL OR brand IS NULL,
           price + purchase_price IS NULL, least(price, purchase_price) <= 0, false
    FROM purchase_prices
    UNION ALL
    SELECT 'store_sales', vendor_no IS NULL OR brand IS NULL,
           sales_price + sales_quantity + sales_dollars + excise_tax IS NULL,
           sales_price <= 0, sales_dollars <> sales_price * sales_quantity
    FROM store_sales
    UNION ALL
    SELECT 'vendor_invoice', vendor_number IS NULL OR po_number IS NULL,
           quantity + dollars + freight IS NULL, freight < 0, false
    FROM vendor_invoice
)
SELECT table_name,
       CASE WHEN no_key THEN 'missing_key' WHEN no_value THEN 'missing_value'
            WHEN bad_price THEN 'bad_price' WHEN mismatch THEN 'amount_mismatch'
            ELSE 'ok' END AS status,
       count(*) AS row_count
FROM flags
GROUP BY ALL

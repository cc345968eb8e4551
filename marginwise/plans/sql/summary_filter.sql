-- Without profitable rows both lists of leaders are empty, and an empty list restricts nothing.
WITH of_top_vendors AS (
    FROM vendor_sales_summary
    WHERE vendor_name IN (SELECT vendor_name FROM top_vendors_by_sales)
       OR NOT EXISTS (FROM top_vendors_by_sales)
)
SELECT 'default' AS selection, * FROM vendor_sales_summary WHERE profit_margin >= -100
UNION ALL
SELECT 'vendors', * FROM of_top_vendors WHERE profit_margin >= 20
UNION ALL
SELECT 'vendors_and_brands', * FROM of_top_vendors
WHERE profit_margin >= 0
  AND (brand IN (SELECT brand FROM top_brands_by_sales) OR NOT EXISTS (FROM top_brands_by_sales))

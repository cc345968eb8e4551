SELECT * REPLACE (
    CASE WHEN vendor_name NOT IN (FROM missing_markers) THEN vendor_name END AS vendor_name)
FROM vendor_sales_summary

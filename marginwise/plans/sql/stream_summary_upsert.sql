SELECT * FROM vendor_sales_summary

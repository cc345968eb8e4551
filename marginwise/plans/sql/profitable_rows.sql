SELECT *
FROM vendor_sales_summary
WHERE least(gross_profit, profit_margin, total_sales_quantity) > 0

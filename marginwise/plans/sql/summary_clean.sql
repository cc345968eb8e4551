SELECT * EXCLUDE (gross_profit, profit_margin, stock_turnover, sales_to_purchase_ratio)
FROM vendor_sales_summary

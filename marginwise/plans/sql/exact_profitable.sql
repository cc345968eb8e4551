-- The profitable summary rows, with money still exact.
SELECT * FROM exact_summary WHERE least(gross_profit, profit_margin, total_sales_quantity) > 0

-- Division of doubles gives infinities, and NaN for 0 / 0.
SELECT * REPLACE (
    nullif(100 * gross_profit / total_sales_dollars, 'NaN'::DOUBLE) AS profit_margin,
    nullif(total_sales_quantity::DOUBLE / total_purchase_quantity, 'NaN'::DOUBLE) AS stock_turnover,
    nullif(total_sales_dollars / total_purchase_dollars, 'NaN'::DOUBLE) AS sales_to_purchase_ratio)
FROM vendor_sales_summary

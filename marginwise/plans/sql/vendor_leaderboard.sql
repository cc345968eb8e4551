SELECT row_number() OVER (ORDER BY total_sales_dollars DESC, vendor_number, vendor_name) AS rank,
       vendor_number, vendor_name, total_sales_dollars, gross_profit, profit_margin
FROM vendor_rollup
QUALIFY rank <= 12

SELECT row_number() OVER (ORDER BY sum(gross_profit) DESC, vendor_name) AS rank, vendor_name,
       sum(total_sales_dollars)::DOUBLE AS sales, sum(gross_profit)::DOUBLE AS gross_profit,
       avg(profit_margin) AS avg_profit_margin
FROM exact_summary
GROUP BY vendor_name

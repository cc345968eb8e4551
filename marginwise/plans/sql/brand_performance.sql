SELECT brand, vendor_name, sum(total_sales_dollars)::DOUBLE AS total_sales_dollars,
       avg(profit_margin) AS profit_margin, sum(gross_profit)::DOUBLE AS gross_profit,
       sum(total_sales_quantity)::BIGINT AS total_sales_quantity
FROM exact_profitable
GROUP BY brand, vendor_name

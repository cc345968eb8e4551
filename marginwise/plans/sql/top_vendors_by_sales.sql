SELECT row_number() OVER (ORDER BY sum(total_sales_dollars) DESC, vendor_name) AS rank,
       vendor_name, sum(total_sales_dollars)::DOUBLE AS total_sales_dollars
FROM exact_profitable
GROUP BY vendor_name
QUALIFY rank <= 10

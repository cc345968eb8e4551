SELECT vendor_number, vendor_name, sum(total_sales_dollars)::DOUBLE AS total_sales
FROM exact_summary
GROUP BY ALL
HAVING total_sales > 0

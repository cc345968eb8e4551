SELECT vendor_no, sales_date, count(*) AS line_count,
       coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity,
       coalesce(sum(sales_dollars), 0)::DOUBLE AS sales_dollars,
       count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(sales_dollars) FILTER (is_late), 0)::DOUBLE AS late_dollars
FROM (SELECT *, loaded_at::DATE > sales_date + 7 AS is_late FROM store_sales)
WHERE vendor_no IS NOT NULL AND sales_date IS NOT NULL
GROUP BY vendor_no, sales_date

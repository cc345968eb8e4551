SELECT store, count(*) AS line_count, count(DISTINCT brand) AS brands,
       sum(sales_dollars)::DOUBLE AS sales_dollars
FROM store_sales sale
WHERE EXISTS (
    FROM exact_summary
    WHERE vendor_number = sale.vendor_no AND brand = sale.brand
      AND profit_margin < 0 AND vendor_name <> '0')
GROUP BY store

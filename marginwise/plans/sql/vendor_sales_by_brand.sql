SELECT brand, coalesce(sum(sales_dollars), 0)::DOUBLE AS sales_dollars,
       coalesce(sum(sales_price), 0)::DOUBLE AS sales_price,
       coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity
FROM store_sales
WHERE vendor_no = 4466 AND brand IS NOT NULL
GROUP BY brand

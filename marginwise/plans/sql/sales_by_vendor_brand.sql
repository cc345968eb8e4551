SELECT vendor_no, brand,
       sum(sales_quantity)::BIGINT AS total_sales_quantity,
       sum(sales_dollars)::DOUBLE AS total_sales_dollars,
       sum(sales_price)::DOUBLE AS total_sales_price,
       sum(excise_tax)::DOUBLE AS total_excise_tax
FROM store_sales
GROUP BY ALL

SELECT row_number() OVER (ORDER BY sum(total_sales_dollars) DESC, brand) AS rank,
       brand, sum(total_sales_dollars)::DOUBLE AS total_sales_dollars
FROM exact_profitable
GROUP BY brand
QUALIFY rank <= 10

SELECT row_number() OVER (ORDER BY gross_profit DESC, total_sales_dollars DESC, brand) AS rank,
       brand, gross_profit, total_sales_dollars, avg_margin
FROM brand_rollup
QUALIFY rank <= 10

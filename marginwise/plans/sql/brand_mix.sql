SELECT *, sum(total_sales_dollars) OVER () AS mix_total_sales
FROM (
    SELECT row_number() OVER (ORDER BY total_sales_dollars DESC, brand) AS rank,
           brand, total_sales_dollars, gross_profit
    FROM brand_rollup
    QUALIFY rank <= 15
)

SELECT row_number() OVER (
           ORDER BY round(profit_margin, 6) DESC, total_sales_dollars, brand, vendor_name) AS rank,
       *, count(*) OVER () AS candidate_count
FROM (
    SELECT *, quantile_cont(total_sales_dollars, 0.25) OVER () AS sales_threshold,
           quantile_cont(profit_margin, 0.75) OVER () AS margin_threshold
    FROM brand_performance
)
WHERE total_sales_dollars <= sales_threshold AND profit_margin >= margin_threshold

WITH stocked AS (
    SELECT brand,
           sum(total_purchase_quantity)::BIGINT AS total_purchase_quantity,
           sum(total_sales_quantity)::BIGINT AS total_sales_quantity,
           sum(total_purchase_dollars)::DOUBLE AS total_purchase_dollars,
           sum(total_sales_dollars)::DOUBLE AS total_sales_dollars
    FROM exact_summary s
    GROUP BY brand
    HAVING sum(s.total_purchase_quantity) > 0
)
SELECT *, total_sales_quantity / total_purchase_quantity AS stock_turnover,
       coalesce(total_sales_dollars / nullif(total_purchase_dollars, 0), 0)
           AS sales_to_purchase_ratio,
       stock_turnover <= quantile_cont(stock_turnover, 0.25) OVER () AS weak_turnover,
       total_sales_dollars < total_purchase_dollars AS below_cost
FROM stocked
QUALIFY weak_turnover OR below_cost

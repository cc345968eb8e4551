WITH pairs AS (
    SELECT vendor_number, brand, total_sales_quantity AS sold, total_sales_dollars AS sales,
           sum(total_purchase_quantity) AS bought, sum(total_purchase_dollars) AS spend
    FROM exact_summary
    GROUP BY ALL
), vendors AS (
    SELECT vendor_number, sum(sales)::DOUBLE AS total_sales_dollars,
           sum(spend)::DOUBLE AS total_purchase_dollars,
           sum(if(bought > 0, spend / bought * sold, spend)) AS cost_of_goods_sold,
           sum(if(bought > 0, spend / bought * (bought - sold), 0)) AS stock_change,
           sum(sales - spend)::DOUBLE AS gross_profit
    FROM pairs
    GROUP BY vendor_number
)
SELECT *, total_sales_dollars - cost_of_goods_sold AS realized_profit,
       coalesce(100 * gross_profit / nullif(total_sales_dollars, 0), 0) AS profit_margin,
       coalesce(100 * realized_profit / nullif(total_sales_dollars, 0), 0) AS realized_margin
FROM vendors

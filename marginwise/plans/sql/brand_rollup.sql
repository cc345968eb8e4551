SELECT brand,
       sum(total_sales_dollars)::DOUBLE AS total_sales_dollars,
       sum(total_purchase_dollars)::DOUBLE AS total_purchase_dollars,
       sum(gross_profit)::DOUBLE AS gross_profit,
       avg(profit_margin) AS avg_margin
FROM exact_selection
GROUP BY brand

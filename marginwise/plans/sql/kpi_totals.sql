SELECT count(*) AS row_count,
       coalesce(sum(total_sales_dollars), 0)::DOUBLE AS total_sales_dollars,
       coalesce(sum(gross_profit), 0)::DOUBLE AS gross_profit,
       coalesce(sum(total_purchase_dollars), 0)::DOUBLE AS total_purchase_dollars,
       avg(profit_margin) AS avg_margin
FROM exact_selection

SELECT vendor_number, vendor_name,
       sum(total_sales_dollars)::DOUBLE AS total_sales_dollars,
       sum(total_purchase_dollars)::DOUBLE AS total_purchase_dollars,
       sum(total_sales_quantity)::BIGINT AS total_sales_quantity,
       sum(total_purchase_quantity)::BIGINT AS total_purchase_quantity,
       max(freight_cost)::DOUBLE AS freight_cost,
       sum(gross_profit)::DOUBLE AS gross_profit,
       greatest(abs(sum(gross_profit)), 1)::DOUBLE AS gross_profit_magnitude,
       coalesce(100 * sum(gross_profit) / nullif(sum(total_sales_dollars), 0), 0) AS profit_margin,
       coalesce(sum(total_sales_quantity) / nullif(sum(total_purchase_quantity), 0), 0)
           AS stock_turnover
FROM exact_selection
GROUP BY vendor_number, vendor_name

SELECT vendor_number, vendor_name,
       sum(total_purchase_quantity)::BIGINT AS total_purchase_qty,
       sum(total_sales_quantity)::BIGINT AS total_sales_qty,
       total_sales_qty / total_purchase_qty AS inventory_turnover
FROM exact_summary
GROUP BY vendor_number, vendor_name
HAVING total_purchase_qty <> 0

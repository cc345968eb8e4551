SELECT vendor_number, vendor_name,
       (sum(bought - sold) FILTER (bought > sold))::BIGINT AS unsold_qty,
       coalesce(sum(spend) FILTER (bought > 0) / sum(bought) FILTER (bought > 0), 0)
           AS avg_unit_cost,
       unsold_qty * avg_unit_cost AS locked_capital
FROM (
    SELECT vendor_number, vendor_name, brand, sum(total_purchase_quantity) AS bought,
           sum(total_sales_quantity) AS sold, sum(total_purchase_dollars) AS spend
    FROM exact_summary
    GROUP BY ALL
)
GROUP BY vendor_number, vendor_name
HAVING bool_or(bought > sold)

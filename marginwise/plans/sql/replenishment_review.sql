WITH bought AS (
    SELECT vendor_number, brand, max(purchase_date) AS last_bought, sum(quantity) AS units
    FROM purchases
    WHERE quantity > 0 AND purchase_price > 0 AND purchase_date <= DATE '2025-12-31'
      AND vendor_number IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
), stock AS (
    SELECT vendor_number, bought.brand, last_bought,
           max(sales_date) FILTER (sales_quantity > 0) AS last_sold,
           greatest(units - greatest(sum(sales_quantity), 0), 0)::BIGINT AS unsold_qty,
           greatest(sum(sales_quantity) FILTER (sales_date >= DATE '2025-10-03'), 0)::BIGINT
               AS recent_units
    FROM bought
    LEFT JOIN store_sales sale
      ON vendor_no = vendor_number AND sale.brand = bought.brand AND sales_date <= DATE '2025-12-31'
    GROUP BY vendor_number, bought.brand, last_bought, units
)
SELECT *, unsold_qty * 90 / nullif(recent_units, 0) AS days_of_cover,
       CASE WHEN recent_units = 0 THEN if(unsold_qty > 0, 'dead_stock', 'inactive')
            WHEN days_of_cover < 14 THEN 'reorder'
            WHEN days_of_cover > 180 THEN 'overstocked' ELSE 'ok' END AS action
FROM stock

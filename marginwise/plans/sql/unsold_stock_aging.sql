-- What is left of a pair is its newest units, so lots are filled from the latest backwards.
WITH lots AS (
    SELECT vendor_number, brand, DATE '2025-12-31' - purchase_date AS age, sum(quantity) AS units,
           sum(quantity * purchase_price) / sum(quantity) AS unit_cost
    FROM purchases
    WHERE quantity > 0 AND purchase_price > 0 AND purchase_date <= DATE '2025-12-31'
      AND vendor_number IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT vendor_no AS vendor_number, brand, sum(sales_quantity) AS units_sold
    FROM store_sales
    WHERE sales_date <= DATE '2025-12-31'
    GROUP BY ALL
), remaining AS (
    SELECT *, sum(units) OVER pair - greatest(coalesce(units_sold, 0), 0) AS in_stock,
           least(units, in_stock - (sum(units) OVER (pair ORDER BY age) - units)) AS units_left
    FROM lots
    LEFT JOIN sold USING (vendor_number, brand)
    WINDOW pair AS (PARTITION BY vendor_number, brand)
)
SELECT vendor_number,
       CASE WHEN age > 365 THEN '366+' WHEN age > 180 THEN '181-365'
            WHEN age > 90 THEN '91-180' ELSE '0-90' END AS age_band,
       sum(units_left)::BIGINT AS unsold_qty, sum(units_left * unit_cost) AS unsold_value,
       count(DISTINCT brand) AS brands
FROM remaining
WHERE units_left > 0
GROUP BY ALL

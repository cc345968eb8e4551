SELECT * EXCLUDE (fitted), if(abs(fitted) < 1e-9, 0, fitted) AS slope,
       slope * ln(2) AS change_per_doubling
FROM (
    SELECT vendor_number, brand, count(*) AS line_count, avg(purchase_price) AS avg_unit_price,
           regr_slope(purchase_price, ln(1 + quantity)) AS fitted
    FROM purchases
    WHERE quantity > 0 AND purchase_price > 0 AND vendor_number IS NOT NULL AND brand IS NOT NULL
    GROUP BY vendor_number, brand
    HAVING count(DISTINCT quantity) > 1
)

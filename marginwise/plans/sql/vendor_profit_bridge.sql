WITH lines AS (
    SELECT vendor_no AS vendor_number, brand, year(sales_date) AS y,
           coalesce(sales_quantity, 0) AS q, coalesce(sales_dollars, 0) AS s, 0 AS b, 0 AS d
    FROM store_sales
    UNION ALL
    SELECT vendor_number, brand, year(purchase_date), 0, 0, coalesce(quantity, 0),
           coalesce(dollars, 0)
    FROM purchases WHERE purchase_price > 0
), pairs AS (
    SELECT vendor_number,
           sum(if(y = 2024, q, 0)) AS q0, sum(if(y = 2025, q, 0)) AS q1,
           sum(if(y = 2024, s, 0)) AS s0, sum(if(y = 2025, s, 0)) AS s1,
           sum(if(y = 2024, b, 0)) AS b0, sum(if(y = 2025, b, 0)) AS b1,
           sum(if(y = 2024, d, 0)) AS d0, sum(if(y = 2025, d, 0)) AS d1,
           least(q0, q1, b0, b1) > 0 AS stays
    FROM lines
    WHERE y IN (2024, 2025) AND vendor_number IS NOT NULL AND brand IS NOT NULL
    GROUP BY vendor_number, brand
), effects AS (
    SELECT vendor_number, sum(s0 - d0) AS prior_profit, sum(s1 - d1) AS current_profit,
           sum((q1 - q0) * (s0 / q0 - d0 / b0)) FILTER (stays) AS volume_effect,
           sum(q1 * (s1 / q1 - s0 / q0)) FILTER (stays) AS price_effect,
           sum(q1 * (d0 / b0 - d1 / b1)) FILTER (stays) AS cost_effect,
           sum((b0 - q0) * (d0 / b0) - (b1 - q1) * (d1 / b1)) FILTER (stays) AS stock_effect,
           sum(s1 - d1 - s0 + d0) FILTER (NOT stays) AS range_effect
    FROM pairs
    GROUP BY vendor_number
)
SELECT vendor_number,
       if(abs(COLUMNS('.*(profit|effect)')) >= 1e-6, COLUMNS('.*(profit|effect)'), 0)::DOUBLE
           AS '\0'
FROM effects

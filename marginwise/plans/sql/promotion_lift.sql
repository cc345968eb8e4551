WITH shelf AS (
    SELECT vendor_number AS vendor_no, brand, min(price) AS shelf
    FROM purchase_prices WHERE price > 0 GROUP BY ALL
), days AS (
    SELECT vendor_no, brand, shelf, sales_date, bool_and(sales_price < shelf) AS marked,
           sum(sales_quantity) AS sold,
           sum((shelf - sales_price)::DECIMAL(38, 2) * sales_quantity) AS given
    FROM store_sales JOIN shelf USING (vendor_no, brand)
    WHERE sales_quantity > 0 AND sales_price > 0 AND sales_date IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT vendor_no, brand, min(sales_date) AS start_date, max(sales_date) AS end_date,
           shelf::DOUBLE AS shelf_price, count(*) AS selling_days, sum(sold)::BIGINT AS units,
           sum(given)::DOUBLE AS markdown_dollars
    FROM (
        SELECT *, max(sales_date) FILTER (NOT marked)
                      OVER (PARTITION BY vendor_no, brand ORDER BY sales_date) AS last_regular
        FROM days
    )
    WHERE marked
    GROUP BY vendor_no, brand, shelf, last_regular
)
SELECT *, units / selling_days / baseline_units AS lift
FROM runs, LATERAL (
    SELECT avg(sold) AS baseline_units
    FROM days
    WHERE days.vendor_no = runs.vendor_no AND days.brand = runs.brand AND NOT marked
      AND start_date - sales_date BETWEEN 1 AND 28
)

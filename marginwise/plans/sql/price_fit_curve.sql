WITH grid AS (
    SELECT unnest(range(200)) AS point, min(quantity) AS low, quantile_cont(quantity, 0.99) AS high
    FROM valid_purchase_lines
    HAVING count(*) > 0
), steps AS (
    SELECT point, low + (high - low) * point / 199 AS quantity FROM grid
)
SELECT *, (SELECT intercept + slope * ln(1 + quantity) FROM price_log_fit) AS fitted_price
FROM steps

WITH deciles AS (
    SELECT unnest(quantile_cont(quantity, [0, .1, .2, .3, .4, .5, .6, .7, .8, .9, 1])) AS decile
    FROM valid_purchase_lines
), ranges AS (
    SELECT row_number() OVER upwards AS band, edge AS lower_edge,
           lead(edge, 1, edge) OVER upwards AS upper_edge
    FROM (SELECT DISTINCT round(decile, 1) AS edge FROM deciles)
    WINDOW upwards AS (ORDER BY edge)
)
SELECT band, lower_edge, upper_edge,
       avg(quantity) AS avg_qty, min(quantity) AS min_qty, max(quantity) AS max_qty,
       avg(purchase_price) AS avg_unit_price, count(*) AS line_count
FROM valid_purchase_lines
JOIN ranges ON (quantity > lower_edge OR band = 1) AND quantity <= upper_edge
GROUP BY ALL

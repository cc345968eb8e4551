SELECT count(*) AS line_count,
       CASE WHEN count(DISTINCT quantity) > 1
            THEN regr_slope(purchase_price, ln(1 + quantity)) END AS slope,
       avg(purchase_price) - slope * avg(ln(1 + quantity)) AS intercept,
       slope * ln(2) AS change_per_doubling
FROM valid_purchase_lines

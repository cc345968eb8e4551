SELECT count(*) AS line_count,
       CASE WHEN count(DISTINCT quantity) > 1 AND count(DISTINCT purchase_price) > 1
            THEN corr(quantity, purchase_price) END AS correlation
FROM valid_purchase_lines

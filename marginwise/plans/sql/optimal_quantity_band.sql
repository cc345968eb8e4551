SELECT band, min_qty, max_qty, avg_unit_price, line_count,
       (sum(line_count) OVER ())::BIGINT AS lines_analyzed,
       (SELECT correlation FROM price_quantity_corr) AS correlation,
       (SELECT change_per_doubling FROM price_log_fit) AS change_per_doubling
FROM quantity_bands
QUALIFY line_count >= greatest(100, lines_analyzed // 100)
ORDER BY round(avg_unit_price, 9), band
LIMIT 1

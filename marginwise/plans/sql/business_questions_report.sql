SELECT (SELECT count(*) FROM exact_summary) AS summary_rows,
       (SELECT count(*) FROM exact_profitable) AS analysis_rows,
       (SELECT vendor_name FROM top_vendors_by_sales WHERE rank = 1) AS top_vendor_name,
       (SELECT brand FROM top_brands_by_sales WHERE rank = 1) AS top_brand,
       total_spend, top10_share_pct, vendors_for_80,
       (SELECT count(*) FROM promotion_candidates) AS promotion_pairs,
       (SELECT correlation FROM price_quantity_corr) AS correlation,
       (SELECT change_per_doubling FROM price_log_fit) AS change_per_doubling,
       (SELECT min_qty FROM optimal_quantity_band) AS optimal_min_qty,
       (SELECT max_qty FROM optimal_quantity_band) AS optimal_max_qty,
       (SELECT count(*) FROM low_turnover_vendors) AS slow_vendors,
       (SELECT coalesce(sum(locked_capital), 0) FROM locked_capital) AS total_locked_capital,
       (SELECT avg(profit_margin) FROM tier_margin_union WHERE tier LIKE 'Top%') AS top_tier_margin,
       (SELECT avg(profit_margin) FROM tier_margin_union WHERE tier LIKE 'Low%') AS low_tier_margin
FROM spend_concentration

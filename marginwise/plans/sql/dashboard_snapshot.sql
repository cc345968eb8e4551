SELECT 'totals' AS panel, 1::BIGINT AS rank, 'All' AS label, total_sales_dollars, gross_profit,
       avg_margin AS margin
FROM kpi_totals WHERE row_count > 0
UNION ALL
SELECT 'top_vendors', rank, vendor_name, total_sales_dollars, gross_profit, profit_margin
FROM vendor_leaderboard
UNION ALL
SELECT 'brand_mix', rank, brand::VARCHAR, mix.total_sales_dollars, mix.gross_profit, avg_margin
FROM brand_mix mix JOIN brand_rollup USING (brand)
UNION ALL
SELECT 'brand_profit', rank, brand::VARCHAR, total_sales_dollars, gross_profit, avg_margin
FROM top_brands_by_profit
UNION ALL
SELECT 'drilldown', rank, brand::VARCHAR, total_sales_dollars, gross_profit, profit_margin
FROM vendor_drilldown WHERE rank <= 15

SELECT 'Top-performing vendors' AS tier, *, quantile_cont(total_sales, 0.75) OVER () AS cutoff
FROM vendor_sales_totals
QUALIFY total_sales >= cutoff
UNION ALL
SELECT 'Low-performing vendors', *, quantile_cont(total_sales, 0.25) OVER () AS cutoff
FROM vendor_sales_totals
QUALIFY total_sales <= cutoff

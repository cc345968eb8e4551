WITH totals AS (
    SELECT vendor_number, vendor_name,
           sum(total_sales_dollars)::DOUBLE AS total_sales_dollars,
           sum(total_purchase_dollars)::DOUBLE AS total_purchase_dollars,
           sum(gross_profit)::DOUBLE AS gross_profit
    FROM exact_summary
    GROUP BY vendor_number, vendor_name
)
SELECT totals.*, coalesce(100 * gross_profit / nullif(total_sales_dollars, 0), 0) AS profit_margin,
       pareto.rank AS spend_rank, purchase_share_pct, turnover.inventory_turnover,
       slow.rank IS NOT NULL AS low_turnover, coalesce(stock.locked_capital, 0) AS locked_capital,
       high.tier IS NOT NULL AS top_tier, low.tier IS NOT NULL AS low_tier
FROM totals
LEFT JOIN spend_pareto pareto USING (vendor_number, vendor_name)
LEFT JOIN vendor_turnover turnover USING (vendor_number, vendor_name)
LEFT JOIN low_turnover_vendors slow USING (vendor_number, vendor_name)
LEFT JOIN locked_capital stock USING (vendor_number, vendor_name)
LEFT JOIN (FROM vendor_tiers WHERE tier LIKE 'Top%') high USING (vendor_number, vendor_name)
LEFT JOIN (FROM vendor_tiers WHERE tier LIKE 'Low%') low USING (vendor_number, vendor_name)

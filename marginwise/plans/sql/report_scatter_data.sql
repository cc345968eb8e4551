SELECT 'brand_margin' AS chart, brand, vendor_name, own.total_sales_dollars AS x,
       own.profit_margin AS y, 1::BIGINT AS point_count, rank IS NOT NULL AS highlighted
FROM brand_performance own
LEFT JOIN promotion_candidates USING (brand, vendor_name)
UNION ALL
SELECT 'bulk_price', NULL, NULL, quantity, purchase_price, count(*), false
FROM valid_purchase_lines
GROUP BY quantity, purchase_price

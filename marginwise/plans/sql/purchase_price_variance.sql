SELECT vendor_number, brand, cost::DOUBLE AS listed_cost, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, count(*) FILTER (purchase_price > cost) AS lines_above_list,
       sum((purchase_price - cost) * quantity)::DOUBLE AS variance_dollars
FROM purchases
JOIN (
    SELECT vendor_number, brand, min(purchase_price) AS cost
    FROM purchase_prices
    WHERE purchase_price > 0
    GROUP BY ALL
) USING (vendor_number, brand)
WHERE quantity > 0 AND purchase_price > 0
GROUP BY vendor_number, brand, cost

SELECT line.vendor_number, vendor_name, brand, min(line.purchase_price)::DOUBLE AS purchase_price,
       first(volume ORDER BY price DESC NULLS LAST, volume DESC NULLS LAST) AS volume,
       max(price)::DOUBLE AS actual_price,
       sum(quantity)::BIGINT AS total_purchase_quantity,
       sum(dollars)::DOUBLE AS total_purchase_dollars
FROM purchases line
JOIN purchase_prices USING (brand)
WHERE line.purchase_price > 0
GROUP BY ALL

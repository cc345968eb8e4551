-- Listed purchases per vendor, raw name and brand, with money still exact.
SELECT vendor_number, vendor_name, brand,
       avg(line.purchase_price) AS purchase_price,
       avg(listing.price) AS actual_price,
       sum(quantity)::BIGINT AS total_purchase_quantity,
       sum(dollars) AS total_purchase_dollars
FROM purchases line
JOIN purchase_prices listing USING (vendor_number, brand)
WHERE line.purchase_price > 0
GROUP BY ALL

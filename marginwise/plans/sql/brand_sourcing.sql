WITH supplies AS (
    SELECT brand, vendor_number, sum(quantity) AS supplied,
           sum(purchase_price::DECIMAL(38, 2) * quantity) AS paid,
           (paid * 100)::BIGINT / (supplied * 100) AS unit_cost
    FROM purchases
    WHERE quantity > 0 AND purchase_price > 0 AND brand IS NOT NULL AND vendor_number IS NOT NULL
    GROUP BY brand, vendor_number
)
SELECT brand, count(*) AS vendors, sum(supplied)::BIGINT AS units, sum(paid)::DOUBLE AS spend,
       first(vendor_number ORDER BY supplied DESC, vendor_number) AS main_vendor,
       100 * max(supplied) / sum(supplied) AS main_share_pct,
       first(vendor_number ORDER BY unit_cost, vendor_number) AS cheapest_vendor,
       min(unit_cost) AS cheapest_unit_cost,
       sum((unit_cost - lowest) * supplied) AS possible_savings
FROM (SELECT *, min(unit_cost) OVER (PARTITION BY brand) AS lowest FROM supplies)
GROUP BY brand

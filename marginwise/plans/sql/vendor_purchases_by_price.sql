SELECT brand, purchase_price, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(dollars), 0)::DOUBLE AS dollars
FROM purchases
WHERE vendor_number = 4466 AND brand IS NOT NULL AND purchase_price IS NOT NULL
GROUP BY brand, purchase_price

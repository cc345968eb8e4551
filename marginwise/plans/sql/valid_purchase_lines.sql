SELECT quantity, line.purchase_price::DOUBLE AS purchase_price
FROM purchases line
WHERE quantity > 0 AND line.purchase_price > 0

SELECT * REPLACE (total_purchase_dollars::DOUBLE AS total_purchase_dollars) FROM exact_purchases

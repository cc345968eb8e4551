SELECT vendor_number, vendor_name, sum(s.total_purchase_dollars)::DOUBLE AS total_purchase_dollars
FROM exact_summary s
GROUP BY vendor_number, vendor_name
HAVING sum(s.total_purchase_dollars) > 0

SELECT vendor_number, sum(freight)::DOUBLE AS freight_cost FROM vendor_invoice GROUP BY ALL

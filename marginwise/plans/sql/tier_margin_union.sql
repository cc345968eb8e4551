SELECT tier, vendor_number, brand, profit_margin
FROM exact_summary
JOIN (SELECT DISTINCT tier, vendor_number FROM vendor_tiers) USING (vendor_number)

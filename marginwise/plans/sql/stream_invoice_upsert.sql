SELECT vendor_number, po_number, invoice_date, quantity,
       version.dollars::DOUBLE AS dollars, version.freight::DOUBLE AS freight,
       count(*) OVER same_order AS times_received
FROM vendor_invoice version
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
WINDOW same_order AS (PARTITION BY vendor_number, po_number)
QUALIFY row_number() OVER (
    same_order ORDER BY loaded_at DESC NULLS LAST, invoice_date DESC NULLS LAST,
    version.dollars DESC NULLS LAST, version.freight DESC NULLS LAST, quantity DESC NULLS LAST) = 1

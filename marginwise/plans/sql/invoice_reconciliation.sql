WITH ordered AS (
    SELECT vendor_number, po_number, count(*) AS n, sum(quantity) AS units, sum(dollars) AS amount
    FROM purchases
    GROUP BY ALL
), invoiced AS (
    SELECT vendor_number, po_number, count(*) AS n, sum(quantity) AS units, sum(dollars) AS amount
    FROM vendor_invoice
    GROUP BY ALL
)
SELECT vendor_number, po_number,
       coalesce(ordered.n, 0) AS line_count,
       coalesce(ordered.units, 0)::BIGINT AS ordered_quantity,
       coalesce(ordered.amount, 0)::DOUBLE AS ordered_dollars,
       coalesce(invoiced.n, 0) AS invoice_count,
       coalesce(invoiced.units, 0)::BIGINT AS invoiced_quantity,
       coalesce(invoiced.amount, 0)::DOUBLE AS invoiced_dollars,
       CASE WHEN invoice_count = 0 THEN 'no_invoice'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN invoice_count > 1 THEN 'several_invoices'
            WHEN ordered_quantity <> invoiced_quantity OR ordered_dollars <> invoiced_dollars
                THEN 'mismatch'
            ELSE 'matched' END AS status
FROM ordered
FULL JOIN invoiced USING (vendor_number, po_number)
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL

SELECT vendor_number, po_number, count(*) AS line_count, count(invoiced_on) AS matched_lines,
       coalesce(sum(dollars) FILTER (invoiced_on IS NULL), 0)::DOUBLE AS unmatched_dollars,
       min(invoiced_on) AS first_invoice_date
FROM (
    SELECT *, (SELECT min(invoice_date)
               FROM vendor_invoice
               WHERE vendor_number = line.vendor_number AND po_number = line.po_number
                 AND invoice_date - line.purchase_date BETWEEN 0 AND 30) AS invoiced_on
    FROM purchases line
    WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL AND purchase_date IS NOT NULL
)
GROUP BY vendor_number, po_number

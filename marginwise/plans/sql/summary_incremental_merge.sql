-- A row that the base had is updated when the new rows add something to one of its totals.
WITH bought AS (
    SELECT vendor_number, vendor_name, brand, bool_or(is_old) AS in_base,
           sum(quantity) FILTER (NOT is_old) <> 0 OR sum(dollars) FILTER (NOT is_old) <> 0 AS moved
    FROM (SELECT *, coalesce(loaded_at < '2025-12-01', false) AS is_old FROM purchases)
    WHERE purchase_price > 0
    GROUP BY ALL
), sold AS (
    SELECT vendor_no AS vendor_number, brand,
           sum(sales_quantity) <> 0 OR sum(sales_dollars) <> 0
               OR sum(sales_price) <> 0 OR sum(excise_tax) <> 0 AS moved
    FROM store_sales
    WHERE loaded_at >= '2025-12-01' OR loaded_at IS NULL
    GROUP BY ALL
), billed AS (
    SELECT vendor_number, sum(freight) <> 0 AS moved
    FROM vendor_invoice
    WHERE loaded_at >= '2025-12-01' OR loaded_at IS NULL
    GROUP BY ALL
)
SELECT whole.* EXCLUDE (raw_name) REPLACE (
           total_purchase_dollars::DOUBLE AS total_purchase_dollars,
           total_sales_dollars::DOUBLE AS total_sales_dollars,
           total_sales_price::DOUBLE AS total_sales_price,
           total_excise_tax::DOUBLE AS total_excise_tax,
           freight_cost::DOUBLE AS freight_cost,
           gross_profit::DOUBLE AS gross_profit),
       CASE WHEN NOT in_base THEN 'inserted'
            WHEN bought.moved OR sold.moved OR billed.moved THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM exact_summary_with_raw_name whole
LEFT JOIN sold USING (vendor_number, brand)
LEFT JOIN billed USING (vendor_number)
JOIN bought USING (vendor_number, brand)
WHERE bought.vendor_name IS NOT DISTINCT FROM raw_name

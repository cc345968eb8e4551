-- The exact summary beside its raw names. Dividing whole cents gives equal ratios equal doubles.
SELECT *,
       total_sales_dollars - total_purchase_dollars AS gross_profit,
       coalesce((gross_profit * 10000)::BIGINT / nullif((total_sales_dollars * 100)::BIGINT, 0), 0)
           + 0 AS profit_margin,
       coalesce(total_sales_quantity / nullif(total_purchase_quantity, 0), 0) + 0 AS stock_turnover,
       coalesce((total_sales_dollars * 100)::BIGINT
                / nullif((total_purchase_dollars * 100)::BIGINT, 0), 0)
           + 0 AS sales_to_purchase_ratio
FROM (
    SELECT * REPLACE (
        regexp_replace(coalesce(vendor_name, '0'),
                       '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS vendor_name,
        coalesce(actual_price, 0) AS actual_price,
        coalesce(total_purchase_quantity, 0) AS total_purchase_quantity,
        coalesce(total_purchase_dollars, 0) AS total_purchase_dollars),
        joined.vendor_name AS raw_name
    FROM exact_join joined
)

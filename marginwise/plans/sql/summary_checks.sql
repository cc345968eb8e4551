WITH verdicts AS (
    SELECT total_purchase_dollars AS spend,
           list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 16 AS missing_value,
           gross_profit + spend <> total_sales_dollars AS profit_mismatch,
           count(*) OVER (PARTITION BY vendor_number, brand) > 1 AS repeated_pair,
           vendor_name IN ('', '0') AS unnamed_vendor,
           0 IN (total_sales_dollars, spend, total_purchase_quantity) AS zero_denominator,
           total_sales_dollars < 0 OR spend < 0
               OR total_purchase_quantity < 0 OR total_sales_quantity < 0 AS negative_total,
           total_sales_quantity > total_purchase_quantity AS sold_beyond_purchases,
           actual_price <= 0 AS no_shelf_price,
           actual_price > 0 AND purchase_price > actual_price + 1e-9 AS paid_above_shelf_price
    FROM exact_summary
), checks AS (
    SELECT unnest(['missing_value', 'profit_mismatch']) AS check_name, 'error' AS severity
    UNION ALL
    SELECT unnest(['repeated_pair', 'unnamed_vendor', 'zero_denominator', 'negative_total',
                   'sold_beyond_purchases', 'no_shelf_price', 'paid_above_shelf_price']), 'warning'
)
SELECT check_name, severity, count(fails) AS row_count, count(*) FILTER (fails) AS failing_rows,
       coalesce(sum(spend) FILTER (fails), 0)::DOUBLE AS failing_spend,
       coalesce(100 * failing_spend / nullif(sum(spend), 0), 0) AS spend_share_pct
FROM checks
LEFT JOIN (UNPIVOT verdicts ON COLUMNS(* EXCLUDE spend) INTO NAME check_name VALUE fails)
    USING (check_name)
GROUP BY check_name, severity

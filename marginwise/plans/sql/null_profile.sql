SELECT 'purchases' AS dataset, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM purchases)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'purchase_prices', column_name, row_count, row_count - filled
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM purchase_prices)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'store_sales', column_name, row_count, row_count - filled
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM store_sales)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'vendor_invoice', column_name, row_count, row_count - filled
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM vendor_invoice)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'summary_before_cleaning', column_name, row_count, row_count - filled
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM exact_join)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'summary_kpis_unguarded', column_name, row_count, row_count - filled
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM summary_kpis_unguarded)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))

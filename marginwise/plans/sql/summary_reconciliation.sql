WITH lines AS (
    SELECT vendor_number, dollars, coalesce(purchase_price > 0, false) AS priced,
           (SELECT count(*) FROM purchase_prices
            WHERE vendor_number = line.vendor_number AND brand = line.brand) AS times
    FROM purchases line
    UNION ALL BY NAME
    SELECT vendor_no AS vendor_number, sales_dollars,
           (SELECT count(*) FROM exact_summary s
            WHERE s.vendor_number = line.vendor_no AND brand = line.brand) AS times
    FROM store_sales line
    UNION ALL BY NAME
    SELECT vendor_number, total_purchase_dollars, total_sales_dollars FROM exact_summary
), steps AS (
    SELECT vendor_number,
           sum(dollars) AS raw_spend,
           sum(dollars) FILTER (NOT priced) AS unpriced_spend,
           sum(dollars) FILTER (priced AND times = 0) AS unlisted_spend,
           sum(dollars * (times - 1)) FILTER (priced AND times > 0) AS repeated_spend,
           sum(total_purchase_dollars) AS summary_spend,
           sum(sales_dollars) AS raw_sales,
           sum(sales_dollars) FILTER (times = 0) AS dropped_sales,
           sum(sales_dollars * (times - 1)) FILTER (times > 0) AS repeated_sales,
           sum(total_sales_dollars) AS summary_sales
    FROM lines
    GROUP BY vendor_number
)
SELECT vendor_number, coalesce(COLUMNS(* EXCLUDE vendor_number), 0)::DOUBLE FROM steps

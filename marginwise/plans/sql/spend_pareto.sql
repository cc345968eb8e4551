SELECT row_number() OVER by_spend AS rank, vendor_number, vendor_name, total_purchase_dollars,
       100 * cents / sum(cents) OVER () AS purchase_share_pct,
       100 * sum(cents) OVER by_spend / sum(cents) OVER () AS cumulative_pct
FROM (SELECT *, round(total_purchase_dollars * 100)::BIGINT AS cents FROM vendor_spend)
WINDOW by_spend AS (ORDER BY cents DESC, vendor_number, vendor_name)

WITH chosen AS (
    FROM exact_summary
    WHERE profit_margin >= 20
      AND (vendor_name IN (SELECT vendor_name FROM top_vendors_by_sales)
           OR NOT EXISTS (FROM top_vendors_by_sales))
), named AS (
    FROM chosen WHERE vendor_name = (SELECT max(vendor_name) FROM chosen)
), entries AS (
    SELECT 'audit' AS panel, *,
           row_number() OVER (ORDER BY total_sales_dollars DESC, vendor_number, brand, vendor_name,
               total_purchase_dollars, total_purchase_quantity, purchase_price) AS rank
    FROM chosen
    UNION ALL BY NAME
    SELECT 'drilldown' AS panel, *,
           row_number() OVER (ORDER BY total_sales_dollars DESC, brand, vendor_number,
               total_purchase_dollars, stock_turnover) AS rank
    FROM named
    UNION ALL BY NAME
    SELECT 'cards' AS panel, 1 AS rank, sum(total_purchase_dollars) AS total_purchase_dollars,
           sum(total_sales_dollars) AS total_sales_dollars, sum(gross_profit) AS gross_profit,
           avg(profit_margin) AS profit_margin
    FROM chosen HAVING count(*) > 0
    UNION ALL BY NAME (
        SELECT 'vendor_cards' AS panel, 1 AS rank, vendor_name,
               sum(n.total_sales_dollars) AS total_sales_dollars,
               sum(n.gross_profit) AS gross_profit,
               coalesce(sum(n.gross_profit) * 100 / nullif(sum(n.total_sales_dollars), 0), 0)
                   AS profit_margin,
               coalesce(sum(total_sales_quantity) / nullif(sum(total_purchase_quantity), 0), 0) + 0
                   AS stock_turnover
        FROM named n
        GROUP BY vendor_number, vendor_name
        ORDER BY sum(n.total_sales_dollars) DESC, vendor_number
        LIMIT 1
    )
)
SELECT panel, rank, vendor_number, vendor_name, brand,
       format('${:,.0f}', total_purchase_dollars::DOUBLE) AS total_purchase_dollars,
       format('${:,.0f}', total_sales_dollars::DOUBLE) AS total_sales_dollars,
       format('${:,.0f}', gross_profit::DOUBLE) AS gross_profit,
       format('{:.1f}%', profit_margin) AS profit_margin,
       format('{:.2f}x', stock_turnover) AS stock_turnover
FROM entries

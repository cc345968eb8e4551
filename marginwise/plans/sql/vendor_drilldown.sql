SELECT row_number() OVER (ORDER BY own.total_sales_dollars DESC, brand, own.vendor_number,
                                   own.total_purchase_dollars, own.stock_turnover) AS rank,
       own.vendor_number, vendor_name, brand, own.total_purchase_dollars, own.total_sales_dollars,
       own.gross_profit, own.profit_margin, own.stock_turnover,
       leader.total_sales_dollars AS vendor_sales, leader.gross_profit AS vendor_gross_profit,
       leader.profit_margin AS vendor_margin, leader.stock_turnover AS vendor_turnover
FROM vendor_sales_summary own
JOIN (
    FROM vendor_rollup ORDER BY total_sales_dollars DESC, vendor_number, vendor_name LIMIT 1
) leader USING (vendor_name)
WHERE own.profit_margin >= -100

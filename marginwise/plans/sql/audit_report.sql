SELECT row_number() OVER (ORDER BY s.total_sales_dollars DESC, vendor_number, brand, vendor_name,
           s.total_purchase_dollars, total_purchase_quantity, s.purchase_price) AS rank,
       * REPLACE (
           format('${:,.2f}', purchase_price) AS purchase_price,
           format('${:,.2f}', actual_price) AS actual_price,
           format('${:,.0f}', total_purchase_dollars) AS total_purchase_dollars,
           format('${:,.0f}', total_sales_dollars) AS total_sales_dollars,
           format('${:,.0f}', total_sales_price) AS total_sales_price,
           format('${:,.0f}', total_excise_tax) AS total_excise_tax,
           format('${:,.0f}', freight_cost) AS freight_cost,
           format('${:,.0f}', gross_profit) AS gross_profit,
           format('{:.1f}%', profit_margin) AS profit_margin,
           format('{:.2f}x', stock_turnover) AS stock_turnover,
           format('{:.2f}x', sales_to_purchase_ratio) AS sales_to_purchase_ratio)
FROM vendor_sales_summary s
WHERE s.profit_margin >= -100

WITH single AS (
    SELECT * FROM exact_summary QUALIFY count(*) OVER (PARTITION BY vendor_number, brand) = 1
), converted AS (
    SELECT * REPLACE (
        try_cast(round(purchase_price + sign(purchase_price) * 1e-9, 2) AS DECIMAL(10, 2))
            AS purchase_price,
        try_cast(round(actual_price + sign(actual_price) * 1e-9, 2) AS DECIMAL(10, 2))
            AS actual_price,
        try_cast(total_purchase_dollars AS DECIMAL(15, 2)) AS total_purchase_dollars,
        try_cast(total_sales_dollars AS DECIMAL(15, 2)) AS total_sales_dollars,
        try_cast(total_sales_price AS DECIMAL(15, 2)) AS total_sales_price,
        try_cast(total_excise_tax AS DECIMAL(15, 2)) AS total_excise_tax,
        try_cast(freight_cost AS DECIMAL(15, 2)) AS freight_cost,
        try_cast(gross_profit AS DECIMAL(15, 2)) AS gross_profit,
        try_cast(round(profit_margin + sign(profit_margin) * 1e-9, 2) AS DECIMAL(15, 2))
            AS profit_margin,
        try_cast(round(stock_turnover + sign(stock_turnover) * 1e-9, 2) AS DECIMAL(15, 2))
            AS stock_turnover,
        try_cast(round(sales_to_purchase_ratio + sign(sales_to_purchase_ratio) * 1e-9, 2)
                 AS DECIMAL(15, 2)) AS sales_to_purchase_ratio)
    FROM single
    WHERE length(vendor_name) <= 100
)
SELECT * FROM converted WHERE COLUMNS(*) IS NOT NULL

SELECT vendor_number, vendor_name, brand, gross_profit,
       freight_cost * coalesce(weight / nullif(sum(weight) OVER vendor, 0),
                               1 / count(*) OVER vendor) AS allocated_freight,
       gross_profit - total_excise_tax - allocated_freight AS net_profit,
       coalesce(100 * net_profit / nullif(total_sales_dollars, 0), 0) AS net_margin
FROM (SELECT *, greatest(total_purchase_dollars, 0) AS weight FROM vendor_sales_summary)
WINDOW vendor AS (PARTITION BY vendor_number)

-- The summary before cleaning, with money still exact.
SELECT bought.*, sold.*,
       (SELECT coalesce(sum(freight), 0)
        FROM vendor_invoice
        WHERE vendor_number = bought.vendor_number) AS freight_cost
FROM exact_purchases bought,
LATERAL (
    SELECT coalesce(sum(sales_quantity), 0)::BIGINT AS total_sales_quantity,
           coalesce(sum(sales_dollars), 0) AS total_sales_dollars,
           coalesce(sum(sales_price), 0) AS total_sales_price,
           coalesce(sum(excise_tax), 0) AS total_excise_tax
    FROM store_sales
    WHERE vendor_no = bought.vendor_number AND brand = bought.brand
) sold

SELECT * REPLACE (
    total_purchase_dollars::DOUBLE AS total_purchase_dollars,
    total_sales_dollars::DOUBLE AS total_sales_dollars,
    total_sales_price::DOUBLE AS total_sales_price,
    total_excise_tax::DOUBLE AS total_excise_tax,
    freight_cost::DOUBLE AS freight_cost)
FROM exact_join

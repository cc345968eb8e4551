WITH sizeable AS (
    SELECT *, quantile_cont(total_purchase_qty, 0.25) OVER () AS volume_threshold
    FROM vendor_turnover
    QUALIFY total_purchase_qty >= volume_threshold
), slow AS (
    SELECT *, quantile_cont(inventory_turnover, 0.25) OVER () AS turnover_threshold
    FROM sizeable
    QUALIFY inventory_turnover <= turnover_threshold
)
SELECT row_number() OVER (
           ORDER BY inventory_turnover, total_purchase_qty DESC, vendor_number, vendor_name
       ) AS rank,
       *, count(*) OVER () AS flagged_count
FROM slow

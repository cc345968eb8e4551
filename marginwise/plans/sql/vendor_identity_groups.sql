WITH RECURSIVE named AS (
    SELECT DISTINCT vendor_number,
           lower(regexp_replace(vendor_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name
    FROM purchases
    WHERE vendor_number IS NOT NULL
), reachable(vendor_number, other) AS (
    SELECT vendor_number, vendor_number FROM named
    UNION
    SELECT reachable.vendor_number, namesake.vendor_number
    FROM reachable
    JOIN named ON named.vendor_number = other AND named.name NOT IN ('', 'n/a')
    JOIN named namesake USING (name)
)
SELECT vendor_number, group_id, count(*) OVER business AS group_size,
       spend::DOUBLE AS vendor_spend, (sum(spend) OVER business)::DOUBLE AS group_spend
FROM (SELECT vendor_number, min(other) AS group_id FROM reachable GROUP BY ALL)
JOIN (SELECT vendor_number, coalesce(sum(dollars), 0) AS spend FROM purchases GROUP BY ALL)
    USING (vendor_number)
WINDOW business AS (PARTITION BY group_id)

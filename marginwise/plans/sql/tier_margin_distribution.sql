WITH shapes AS (
    SELECT tier, min(profit_margin) AS low, max(profit_margin) AS high,
           CASE WHEN count(DISTINCT round(profit_margin, 9)) > 1
                THEN stddev_samp(profit_margin) * count(*) ^ -0.2 END AS h,
           quantile_cont(profit_margin, [0.25, 0.5, 0.75]) AS quartiles
    FROM tier_margin_union
    GROUP BY tier
), grid AS (
    SELECT *, low - 2 * h + (high - low + 4 * h) * point / 99 AS margin
    FROM (SELECT *, unnest(range(if(h IS NULL, 1, 100))) AS point FROM shapes)
), curve AS (
    SELECT tier, point, margin, quartiles,
           avg(exp(-0.5 * ((margin - profit_margin) / h) ^ 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid
    JOIN tier_margin_union USING (tier)
    GROUP BY ALL
)
SELECT tier, point, margin, if(height < 1e-12, 0, height) AS density,
       quartiles[1] AS q1, quartiles[2] AS median, quartiles[3] AS q3
FROM curve

SELECT row_number() OVER by_capital AS rank, vendor_number, vendor_name, locked_capital,
       100 * locked_capital / nullif(total, 0) AS share_pct,
       100 * sum(locked_capital) OVER by_capital / nullif(total, 0) AS cumulative_share_pct,
       total AS total_locked_capital
FROM (SELECT *, sum(locked_capital) OVER () AS total FROM locked_capital)
WINDOW by_capital AS (ORDER BY round(locked_capital, 6) DESC, vendor_number, vendor_name)

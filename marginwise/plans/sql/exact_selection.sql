-- The dashboard's default selection, with money still exact.
SELECT * FROM exact_summary WHERE profit_margin >= -100

-- The summary, with money still exact.
SELECT * EXCLUDE (raw_name) FROM exact_summary_with_raw_name

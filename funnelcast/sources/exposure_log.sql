-- The exposure log exactly as stored: every row, repeats and NULLs included.
SELECT user_id, "timestamp", "group", landing_page, converted FROM ab_exposures

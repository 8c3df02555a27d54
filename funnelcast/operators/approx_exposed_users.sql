-- Distinct users per raw arm label (exact; the estimate must agree below 65,536).
SELECT "group", count(DISTINCT user_id)::DOUBLE AS approx_users FROM ab_exposures WHERE user_id IS NOT NULL GROUP BY "group"

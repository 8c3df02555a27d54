-- Raw exposures (repeats counted) and distinct non-NULL users per calendar day and raw arm label.
SELECT CAST("timestamp" AS DATE) AS day, "group", count(*)::BIGINT AS exposures, count(DISTINCT user_id)::BIGINT AS users
FROM ab_exposures
GROUP BY 1, 2

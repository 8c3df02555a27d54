-- Whole days between the first and last raw timestamp, at least 1, 22 without timestamps.
SELECT min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       CASE WHEN min("timestamp") IS NULL THEN 22
            ELSE greatest(date_diff('microsecond', min("timestamp"), max("timestamp")) // 86400000000, 1)
       END::INTEGER AS days_in_test
FROM ab_exposures

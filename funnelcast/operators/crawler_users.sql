-- Users active in twelve or more clock hours of one day, with their sessions.
WITH suspects AS (
    SELECT DISTINCT user_id FROM (
        SELECT user_id FROM ab_exposures WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY user_id, timestamp::DATE HAVING count(DISTINCT hour(timestamp)) >= 12)
), timed AS (
    SELECT user_id, timestamp AS seen,
           coalesce(seen > lag(seen) OVER (PARTITION BY user_id ORDER BY seen) + INTERVAL 30 MINUTE, TRUE)::INT AS starts
    FROM ab_exposures SEMI JOIN suspects USING (user_id) WHERE timestamp IS NOT NULL
), numbered AS (
    SELECT user_id, seen, sum(starts) OVER (PARTITION BY user_id ORDER BY seen) AS session FROM timed
), sessions AS (
    SELECT user_id, count(*) AS n, epoch_us(max(seen)) - epoch_us(min(seen)) AS length FROM numbered GROUP BY user_id, session
), visits AS (
    SELECT user_id, count(*) AS n,
           count(DISTINCT CASE WHEN ("group", landing_page) IN (('control', 'old_page'), ('treatment', 'new_page')) THEN "group" END) > 1 AS contaminated
    FROM ab_exposures SEMI JOIN suspects USING (user_id) GROUP BY user_id
)
SELECT v.user_id, v.n AS exposures, 100.0::DOUBLE * v.n / (SELECT count(*) FROM ab_exposures) AS traffic_pct, count(*) AS sessions,
       max(s.n) AS largest_session, max(s.length) / 60000000 AS longest_minutes, v.contaminated
FROM visits v JOIN sessions s USING (user_id) GROUP BY ALL

-- Share of users converted by whole days since their first exposure, per arm.
WITH valid AS (
    SELECT user_id, timestamp AS seen, "group" AS arm, converted FROM ab_exposures
    WHERE user_id IS NOT NULL AND ("group", landing_page) IN (('control', 'old_page'), ('treatment', 'new_page'))
), users AS (
    SELECT any_value(arm) AS arm, min(seen) AS start, min(seen) FILTER (WHERE converted = 1) AS bought
    FROM valid GROUP BY user_id HAVING count(DISTINCT arm) = 1 AND min(seen) IS NOT NULL
), observed AS (
    SELECT arm, bought IS NOT NULL AS converts,
           (epoch_us(coalesce(bought, (SELECT max(timestamp) FROM ab_exposures))) - epoch_us(start)) // 86400000000 AS day FROM users
), days AS (
    SELECT arm, unnest(range(max(day) + 1)) AS day FROM observed GROUP BY arm
), daily AS (
    SELECT d.arm, d.day, count(*) FILTER (WHERE o.day >= d.day) AS at_risk, count(*) FILTER (WHERE o.converts AND o.day = d.day) AS conversions
    FROM days d JOIN observed o USING (arm) GROUP BY d.arm, d.day
)
SELECT arm AS experiment_group, day::INT AS day, at_risk, conversions,
       1 - product(1 - conversions / at_risk) OVER (PARTITION BY arm ORDER BY day) AS converted_share
FROM daily

-- For every day D, the whole cleaning redone on the rows stamped before D + 1 day.
WITH days AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM ab_exposures WHERE "timestamp" IS NOT NULL),
valid AS (
    SELECT d.day, e.user_id, e."timestamp" AS ts, e."group" AS g, e.converted
    FROM days d JOIN ab_exposures e ON e."timestamp" < d.day + INTERVAL 1 DAY
    WHERE e.user_id IS NOT NULL
      AND ((e."group" = 'control' AND e.landing_page = 'old_page')
        OR (e."group" = 'treatment' AND e.landing_page = 'new_page'))
),
users AS (
    SELECT day, user_id FROM valid GROUP BY day, user_id HAVING count(DISTINCT g) = 1
),
ranked AS (
    SELECT v.*, row_number() OVER (PARTITION BY v.day, v.user_id ORDER BY ts, converted) AS rn
    FROM valid v JOIN users u ON u.day = v.day AND u.user_id = v.user_id
),
totals AS (
    SELECT d.day,
           count(r.user_id) FILTER (WHERE r.g = 'control')::BIGINT AS nc,
           count(r.user_id) FILTER (WHERE r.g = 'treatment')::BIGINT AS nt,
           coalesce(sum(r.converted) FILTER (WHERE r.g = 'control'), 0)::BIGINT AS xc,
           coalesce(sum(r.converted) FILTER (WHERE r.g = 'treatment'), 0)::BIGINT AS xt
    FROM days d LEFT JOIN ranked r ON r.day = d.day AND r.rn = 1
    GROUP BY d.day
),
stats AS (
    SELECT *, xc::DOUBLE / nullif(nc, 0) AS pc, xt::DOUBLE / nullif(nt, 0) AS pt,
           (xc + xt)::DOUBLE / nullif(nc + nt, 0) AS q
    FROM totals
),
z AS (SELECT *, (pt - pc) / nullif(sqrt(q * (1 - q) * (1.0 / nullif(nt, 0) + 1.0 / nullif(nc, 0))), 0) AS z FROM stats)
SELECT day, nc, nt, xc, xt, z, (SELECT CASE WHEN z IS NULL THEN NULL WHEN z * z / 2 = 0 THEN 1.0 WHEN z * z / 2 > 100 THEN 0.0
             ELSE 1 - sum(exp((0.5 + n) * ln(z * z / 2) - z * z / 2 - lgamma(0.5 + n + 1))) END
        FROM range(400) t(n)) AS p_value, (pt - pc) * 100 AS abs_lift_pp FROM z

-- Distinct visitors per step table (exact; the estimate must agree below 65,536).
SELECT 'home' AS step, count(DISTINCT user_id)::DOUBLE AS approx_visitors FROM home_page_visits
UNION ALL SELECT 'search', count(DISTINCT user_id) FROM search_page_visits
UNION ALL SELECT 'payment', count(DISTINCT user_id) FROM payment_page_visits
UNION ALL SELECT 'confirmation', count(DISTINCT user_id) FROM confirmation_page_visits

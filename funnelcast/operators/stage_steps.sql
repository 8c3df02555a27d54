-- Every step-table row tagged with its step.
SELECT 'home' AS step, user_id FROM home_page_visits
UNION ALL SELECT 'search', user_id FROM search_page_visits
UNION ALL SELECT 'payment', user_id FROM payment_page_visits
UNION ALL SELECT 'confirmation', user_id FROM confirmation_page_visits

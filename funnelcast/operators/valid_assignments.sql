-- Exposure rows whose arm matches the page shown.
WITH valid AS (
    SELECT user_id, "timestamp" AS event_timestamp, "group" AS experiment_group, landing_page, converted
    FROM ab_exposures
    WHERE user_id IS NOT NULL
      AND (("group" = 'control' AND landing_page = 'old_page')
        OR ("group" = 'treatment' AND landing_page = 'new_page'))
)
SELECT * FROM valid

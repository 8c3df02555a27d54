-- The exposure log renamed, values as logged.
SELECT user_id, "timestamp" AS event_timestamp, "group" AS experiment_group, landing_page, converted FROM ab_exposures

-- The country table as given.
SELECT user_id, country FROM user_countries

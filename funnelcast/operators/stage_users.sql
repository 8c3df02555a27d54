-- Profiles renamed, device and sex lower-cased.
SELECT user_id, date AS signup_date, lower(device) AS device, lower(sex) AS gender FROM user_profiles

-- Each raw device and sex spelling with its key and display label.
SELECT 'device' AS dimension, device AS raw_value, lower(device) AS key_value,
       array_to_string(list_transform(string_split(lower(device), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS display_label,
       count(*)::BIGINT AS "rows"
FROM user_profiles WHERE device IS NOT NULL GROUP BY device
UNION ALL
SELECT 'gender', sex, lower(sex), array_to_string(list_transform(string_split(lower(sex), ' '), lambda w: upper(w[1:1]) || w[2:]), ' '),
       count(*)::BIGINT
FROM user_profiles WHERE sex IS NOT NULL GROUP BY sex

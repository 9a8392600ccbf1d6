-- The :k most frequent types where the location description equals :location exactly.
SELECT coalesce(crime_type, '') AS crime_type, count(1) AS number_of_incident
FROM crimes
WHERE location_desc = :location
GROUP BY coalesce(crime_type, '')
ORDER BY number_of_incident DESC, crime_type ASC
LIMIT :k

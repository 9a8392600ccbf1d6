-- Per-type counts where the location description equals :location, first :n types by name.
SELECT coalesce(crime_type, '') AS crime_type, count(1) AS num_incidents
FROM crimes
WHERE location_desc = :location
GROUP BY coalesce(crime_type, '')
ORDER BY crime_type ASC
LIMIT :n

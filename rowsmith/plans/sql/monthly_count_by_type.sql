-- Incidents per month (yyyyMM of the wall-clock incident date) and primary type.
SELECT crime_month, count(1) AS crime_count, crime_type
FROM (
  SELECT CAST(year(ts) * 100 + month(ts) AS INT) AS crime_month,
         coalesce(crime_type, '') AS crime_type
  FROM (
    SELECT CASE WHEN try_to_timestamp(crime_date || ' +0000', 'M/d/yyyy h:mm:ss a Z') IS NOT NULL
                THEN to_timestamp_ntz(crime_date, 'M/d/yyyy h:mm:ss a') END AS ts,
           crime_type
    FROM crimes))
GROUP BY crime_month, crime_type
ORDER BY crime_month ASC NULLS FIRST, crime_count DESC, crime_type ASC

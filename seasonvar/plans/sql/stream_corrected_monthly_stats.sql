SELECT entity, year, month, count(*) AS readings,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM winners
WHERE NOT withdrawn AND entity IS NOT NULL AND day IS NOT NULL AND reading IS NOT NULL
GROUP BY ALL

SELECT entity, year, month,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM named GROUP BY ALL

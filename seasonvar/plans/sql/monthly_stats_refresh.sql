SELECT entity, year, month,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM corrected JOIN census USING (town)
WHERE entity IS NOT NULL AND population >= 1000
GROUP BY ALL

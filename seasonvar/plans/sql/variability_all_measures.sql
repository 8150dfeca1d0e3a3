WITH measured AS (
    SELECT entity, measure, year, month, decimal_number(cell) AS reading
    FROM (
        SELECT entity, year, month, temperature, humidity, pressure, wind_speed
        FROM pairs WHERE day IS NOT NULL
    ) UNPIVOT (cell FOR measure IN (temperature, humidity, pressure, wind_speed))
),
per_year AS (
    SELECT entity, measure, year, month,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM measured WHERE reading IS NOT NULL GROUP BY ALL
),
spreads AS (
    SELECT entity, measure, month, count(*)::INTEGER AS years,
           stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
           stddev_samp(max_reading) AS std_max
    FROM per_year GROUP BY ALL
)
SELECT * REPLACE (if(std_avg < 1e-9, 0, std_avg) AS std_avg,
                  if(std_min < 1e-9, 0, std_min) AS std_min,
                  if(std_max < 1e-9, 0, std_max) AS std_max)
FROM spreads

SELECT town AS code, month, (count(year) FILTER (avg_reading IS NOT NULL))::INTEGER AS years,
       stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
       stddev_samp(max_reading) AS std_max
FROM (
    SELECT town, year, month,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM of_large_towns GROUP BY ALL
)
GROUP BY ALL

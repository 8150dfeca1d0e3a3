SELECT threshold, entity, month,
       stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
       stddev_samp(max_reading) AS std_max
FROM (
    SELECT threshold, entity, year, month,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM named JOIN census USING (town)
    JOIN (VALUES (0), (500), (1000), (5000), (20000), (100000)) t(threshold)
        ON population >= threshold
    GROUP BY ALL
)
GROUP BY ALL

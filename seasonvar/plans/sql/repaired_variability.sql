SELECT entity, month, stddev_samp(mean) AS std_avg, stddev_samp(low) AS std_min,
       stddev_samp(high) AS std_max
FROM (
    SELECT entity, year, month, avg(kelvin) AS mean, min(kelvin) AS low, max(kelvin) AS high
    FROM (
        SELECT entity, year, month, decimal_number(temperature) AS degrees,
               CASE WHEN degrees BETWEEN 183 AND 334 THEN degrees
                    WHEN degrees BETWEEN -90 AND 60 AND degrees <> 0 THEN degrees + 273.15
               END AS kelvin
        FROM pairs
    )
    GROUP BY ALL
)
GROUP BY ALL

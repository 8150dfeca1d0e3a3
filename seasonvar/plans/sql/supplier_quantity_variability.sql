SELECT entity, month, stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
       stddev_samp(max_reading) AS std_max
FROM (
    SELECT entity, year, month,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM (
        SELECT s_name AS entity, year(l_shipdate) AS year, month(l_shipdate)::INTEGER AS month,
               TRY_CAST(trunc(l_quantity) AS INTEGER) AS reading
        FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
        WHERE s_name IS NOT NULL AND s_acctbal >= 1000 AND NOT isnan(s_acctbal)
    )
    GROUP BY ALL
)
GROUP BY ALL

SELECT a.entity, a.year, a.month, count(*)::INTEGER AS years,
       stddev_samp(b.avg_reading) AS std_avg, stddev_samp(b.min_reading) AS std_min,
       stddev_samp(b.max_reading) AS std_max
FROM means a JOIN means b
    ON a.entity = b.entity AND a.month = b.month AND b.year BETWEEN a.year - 4 AND a.year
GROUP BY ALL

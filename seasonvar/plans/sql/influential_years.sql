SELECT entity, month, years, oddest_year, std_avg,
       (SELECT stddev_samp(avg_reading) FROM means others
        WHERE (others.entity, others.month) = (found.entity, found.month)
          AND others.year <> oddest_year) AS std_avg_without
FROM (
    SELECT entity, month, count(*)::INTEGER AS years, stddev_samp(avg_reading) AS std_avg,
           first(year ORDER BY round(abs(avg_reading - normal), 6) DESC, year) AS oddest_year
    FROM (SELECT *, avg(avg_reading) OVER (PARTITION BY entity, month) AS normal FROM means)
    GROUP BY ALL
) found
WHERE years >= 3

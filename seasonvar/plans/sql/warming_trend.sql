SELECT * REPLACE (if(abs(slope) < 1e-9, 0, slope) AS slope)
FROM (
    SELECT entity, month, count(*)::INTEGER AS years, min(year) AS first_year,
           max(year) AS last_year, regr_slope(avg_reading, year) AS slope
    FROM means GROUP BY ALL HAVING count(*) >= 2
)

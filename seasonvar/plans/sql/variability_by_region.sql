WITH usable AS (SELECT * FROM pairs WHERE day IS NOT NULL AND reading IS NOT NULL),
pooled AS (
    SELECT 'region' AS level, region_name, entity, year, month, reading FROM usable
    UNION ALL
    SELECT 'country', NULL, entity, year, month, reading FROM usable
),
per_year AS (
    SELECT level, region_name, year, month, list(DISTINCT entity) AS names,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM pooled GROUP BY ALL
)
SELECT level, region_name, month, list_unique(flatten(list(names)))::BIGINT AS towns,
       stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
       stddev_samp(max_reading) AS std_max
FROM per_year GROUP BY ALL

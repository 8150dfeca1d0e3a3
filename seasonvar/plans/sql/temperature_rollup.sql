SELECT entity, level,
       CASE level WHEN 'day' THEN day WHEN 'month' THEN make_date(year, month, 1)
                  WHEN 'year' THEN make_date(year, 1, 1) END AS period_start,
       count(*) AS readings,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS level
    FROM pairs WHERE day IS NOT NULL AND reading IS NOT NULL
)
GROUP BY ALL

WITH normals AS (
    SELECT entity, month, avg(avg_reading) AS normal, stddev_samp(avg_reading) AS spread
    FROM means GROUP BY ALL
),
compared AS (
    SELECT entity, year, month, avg_reading, normal, avg_reading - normal AS anomaly,
           CASE WHEN spread >= 1e-9 THEN anomaly / spread END AS z_score
    FROM means JOIN normals USING (entity, month)
)
SELECT * REPLACE (if(abs(normal) < 1e-9, 0, normal) AS normal,
                  if(abs(anomaly) < 1e-9, 0, anomaly) AS anomaly,
                  if(abs(z_score) < 1e-9, 0, z_score) AS z_score)
FROM compared

WITH reports AS (
    SELECT * FROM (
        SELECT station_id, year, month, decimal_number(temperature) AS degrees,
               decimal_number(latitude) AS north, decimal_number(longitude) AS east
        FROM typed
    )
    WHERE station_id IS NOT NULL AND year IS NOT NULL AND degrees IS NOT NULL
      AND abs(north) <= 90 AND abs(east) <= 180
),
places AS (
    SELECT station_id, radians(median(north)) AS north, radians(median(east)) AS east
    FROM reports GROUP BY ALL
),
nearest AS (
    SELECT a.station_id, b.station_id AS neighbour
    FROM places a JOIN places b ON a.station_id <> b.station_id
    QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY
        round(2 * 6371000 * asin(least(1, sqrt(sin((a.north - b.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2)))),
        b.station_id) <= 5
),
anomalies AS (
    SELECT station_id, year, month,
           avg(degrees) - median(avg(degrees)) OVER (PARTITION BY station_id, month) AS anomaly
    FROM reports GROUP BY station_id, year, month
),
checked AS (
    SELECT a.*, count(b.anomaly)::INTEGER AS neighbours, median(b.anomaly) AS expected
    FROM anomalies a LEFT JOIN nearest USING (station_id)
    LEFT JOIN anomalies b ON b.station_id = neighbour AND b.year = a.year AND b.month = a.month
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(anomaly) < 1e-9, 0, anomaly) AS anomaly,
                  if(abs(expected) < 1e-9, 0, expected) AS expected),
       neighbours >= 3 AND abs(anomaly - expected) > 10 + 1e-9 AS suspect
FROM checked

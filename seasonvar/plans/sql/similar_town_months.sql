SELECT entity, month,
       (row_number() OVER (PARTITION BY entity, month ORDER BY distance, neighbour))::INTEGER
           AS place,
       neighbour, distance
FROM (
    SELECT a.entity, a.month, b.entity AS neighbour,
           round(sqrt((a.std_avg - b.std_avg) ^ 2 + (a.std_min - b.std_min) ^ 2
                      + (a.std_max - b.std_max) ^ 2), 6) AS distance
    FROM points a JOIN points b ON a.month = b.month AND a.entity <> b.entity
)
QUALIFY place <= 5

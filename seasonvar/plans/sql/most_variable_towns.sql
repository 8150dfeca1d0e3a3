SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY round(std_avg, 6) DESC, entity))::INTEGER
           AS place,
       entity, std_avg, std_min, std_max
FROM points QUALIFY place <= 10

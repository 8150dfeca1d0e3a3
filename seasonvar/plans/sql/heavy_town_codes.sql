SELECT town AS code, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM typed WHERE town IS NOT NULL GROUP BY town
QUALIFY estimated_rows * 100 >= total_rows

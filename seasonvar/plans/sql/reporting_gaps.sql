WITH covered AS (
    SELECT DISTINCT entity, date_trunc('month', day)::DATE AS start
    FROM named WHERE day IS NOT NULL AND reading IS NOT NULL
),
steps AS (SELECT *, lead(start) OVER (PARTITION BY entity ORDER BY start) AS next FROM covered)
SELECT entity, (start + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', start, next) - 1)::INTEGER AS missing_months
FROM steps WHERE missing_months > 0

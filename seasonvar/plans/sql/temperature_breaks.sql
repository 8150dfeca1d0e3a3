WITH anomalies AS (
    SELECT entity, make_date(year, month, 1) AS first_day,
           avg_reading - avg(avg_reading) OVER (PARTITION BY entity, month) AS anomaly
    FROM means
),
residuals AS (
    SELECT entity, first_day, anomaly - median(anomaly) OVER (PARTITION BY first_day) AS residual
    FROM anomalies
),
splits AS (
    SELECT entity, split.first_day AS break_month, count(*) AS n, var_samp(other.residual) AS v,
           count(*) FILTER (other.first_day < split.first_day) AS k,
           avg(other.residual) FILTER (other.first_day >= split.first_day)
               - avg(other.residual) FILTER (other.first_day < split.first_day) AS shift
    FROM residuals split JOIN residuals other USING (entity) GROUP BY ALL
),
best AS (
    SELECT *, k * (n - k) * shift * shift / (n * v) AS score FROM splits
    WHERE k >= 12 AND n - k >= 12 AND v > 1e-9
    QUALIFY score >= max(score) OVER (PARTITION BY entity) - 1e-9
)
SELECT entity, n::INTEGER AS months, break_month, if(abs(shift) < 1e-9, 0, shift) AS shift,
       if(abs(score) < 1e-9, 0, score) AS score
FROM best QUALIFY row_number() OVER (PARTITION BY entity ORDER BY break_month) = 1

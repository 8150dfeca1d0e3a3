WITH records AS (
    SELECT entity, month, min(reading) AS record_low, max(reading) AS record_high
    FROM named GROUP BY ALL
)
SELECT delivery_id, entity, day AS obs_date, reading,
       if(reading < record_low, 'low', 'high') AS kind, record_low, record_high
FROM deliveries JOIN records USING (entity, month)
WHERE NOT withdrawn AND reading NOT BETWEEN record_low AND record_high

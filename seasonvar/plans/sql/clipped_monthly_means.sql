WITH RECURSIVE usable AS (SELECT * FROM named WHERE day IS NOT NULL AND reading IS NOT NULL),
passes(entity, month, remaining) AS (
    SELECT entity, month, list(reading) FROM usable GROUP BY ALL
    UNION ALL
    SELECT entity, month, near
    FROM (
        SELECT *, list_filter(remaining, lambda x: abs(x - mean) <= 3 * spread + 1e-9) AS near
        FROM (
            SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS spread FROM passes
        )
        WHERE spread IS NOT NULL
    )
    WHERE len(near) < len(remaining)
),
survivors AS (
    SELECT entity, month, list_distinct(arg_min(remaining, len(remaining))) AS remaining
    FROM passes GROUP BY ALL
),
marked AS (
    SELECT *, if(list_contains(remaining, reading), reading, NULL) AS kept_reading
    FROM usable JOIN survivors USING (entity, month)
)
SELECT entity, year, month, count(kept_reading) AS kept,
       count(*) - count(kept_reading) AS discarded, avg(kept_reading) AS avg_reading,
       min(kept_reading) AS min_reading, max(kept_reading) AS max_reading
FROM marked GROUP BY ALL

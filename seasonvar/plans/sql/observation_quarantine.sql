SELECT station_id, obs_date, communes__name_, communes__code_, temperature,
       CASE WHEN entity IS NULL THEN 'no_name' WHEN day IS NULL THEN 'bad_date'
            WHEN town IS NULL THEN 'bad_code' ELSE 'bad_temperature' END AS reason,
       (entity IS NULL)::INTEGER + (day IS NULL)::INTEGER + (town IS NULL)::INTEGER
           + (reading IS NULL)::INTEGER AS failed_checks
FROM typed
WHERE entity IS NULL OR day IS NULL OR town IS NULL OR reading IS NULL

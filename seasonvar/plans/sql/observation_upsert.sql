SELECT station_id, obs_date, communes__name_, communes__code_, temperature, delivery_id
FROM corrected

SELECT * FROM weather_obs

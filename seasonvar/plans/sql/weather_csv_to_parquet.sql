SELECT * FROM weather_export

SELECT * FROM weather_export AS sanitized(
    "ID_station", "Date", "communes__name_", "communes__code_", "Température", "Humidité",
    "Pression__Pa_", "Vent__moyenne__10_mn_", "Latitude", "Longitude", "Altitude__0_mer_",
    "region__name_", "Remarque"
)

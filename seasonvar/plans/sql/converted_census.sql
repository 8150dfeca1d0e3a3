SELECT * FROM census_export AS stored(
    "CODGEO", "LIBGEO", "DEP", "Population", "Nb_Ménages", "Superficie__km2_", "Remarque"
)

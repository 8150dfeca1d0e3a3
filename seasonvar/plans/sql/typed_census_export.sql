SELECT whole_number(codgeo) AS code, whole_number(population) AS population FROM census_export

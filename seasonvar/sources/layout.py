"""Column mappings from the weather and census exports to the archive tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from seasonvar.functions.names import safe_name

EXPORT_SEPARATOR = ";"

# Weather export headers, in file order, mapped to their archive column names.
WEATHER_FIELDS = {
    "ID station": "station_id",
    "Date": "obs_date",
    "communes (name)": "communes__name_",
    "communes (code)": "communes__code_",
    "Température": "temperature",
    "Humidité": "humidity",
    "Pression (Pa)": "pressure",
    "Vent, moyenne {10 mn}": "wind_speed",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Altitude (0=mer)": "altitude",
    "region (name)": "region_name",
    "Remarque": "remark",
}

# Census export headers, in file order, mapped to their archive column names.
CENSUS_FIELDS = {
    "CODGEO": "codgeo",
    "LIBGEO": "libgeo",
    "DEP": "dep",
    "Population": "population",
    "Nb Ménages": "households",
    "Superficie (km2)": "area_km2",
    "Remarque": "remark",
}

# Raw report columns (station, date, town and temperature) shared by the archive and the feed.
REPORT_COLUMNS = (
    "station_id",
    "obs_date",
    "communes__name_",
    "communes__code_",
    "temperature",
)

# Schema of a feed delivery, which inserts, corrects or withdraws a report.
DELIVERY_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, withdrawn boolean, "
    + ", ".join(f"{name} string" for name in REPORT_COLUMNS)
)


def rename_to_archive_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Rename columns from raw or sanitized export headers to their archive names.

    This lets CSV exports, converted Parquet and archive tables share the same operators.
    """
    rename_map = {safe_name(header).lower(): name for header, name in fields.items()}
    return df.toDF(
        *[rename_map.get(safe_name(column).lower(), column) for column in df.columns]
    )

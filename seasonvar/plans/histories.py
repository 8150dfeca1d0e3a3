"""Station and town time series analyses: sensor faults, gap filling, spells and change points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asin,
    avg,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode,
    least,
    lit,
    make_date,
    median,
    month,
    percentile,
    radians,
    rank,
    row_number,
    sequence,
    sin,
    struct,
    unix_date,
    when,
    year,
)

from seasonvar.functions.names import name_key
from seasonvar.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from seasonvar.functions.parsing import parse_double, parse_int, parse_local_date
from seasonvar.operators.census import summarize_large_towns
from seasonvar.operators.joins import lookup_join
from seasonvar.operators.medians import compute_medians
from seasonvar.operators.neighbours import DistanceMetric, nearest_neighbours
from seasonvar.operators.series import find_state_runs, detect_change_points
from seasonvar.operators.statistics import (
    TOWN_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    merge_summaries,
    filter_valid_summaries,
)
from seasonvar.plans.tables import Tables
from seasonvar.workspace import pinned

EARTH_RADIUS_METRES = 6_371_000
NUM_NEAREST_STATIONS = 5
MIN_REFERENCE_COUNT = 3
SUSPECT_THRESHOLD_KELVIN = 10

MIN_SPELL_DAYS = 3
SPELL_PERCENTILE = 90

MIN_SEGMENT_MONTHS = 12


def _to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert to 3D coordinates in metres, where Euclidean and great-circle distances rank alike."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return array(*[component * EARTH_RADIUS_METRES for component in unit_vector])


def _chord_to_great_circle_metres(chord: Column) -> Column:
    diameter = 2 * EARTH_RADIUS_METRES
    return F.round(asin(least(chord / diameter, lit(1.0))) * diameter)


def station_neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """Detect faulty sensors by comparing each station's monthly anomaly with its five nearest.

    A station's location is its median coordinates. An anomaly is a monthly mean minus the median of
    that calendar month's means. ``expected`` is the median anomaly of the ``neighbours`` with data
    for the month. With at least three of them, a difference above 10 kelvin is flagged ``suspect``.
    """
    numeric_cols = [
        parse_double(name).alias(name)
        for name in ("temperature", "latitude", "longitude")
    ]
    raw_reports = Tables(spark, folder).read("weather_obs")
    reports = raw_reports.select(
        "station_id", parse_local_date("obs_date").alias("day"), *numeric_cols
    )
    # Aggregate before filtering to avoid parsing values twice.
    summaries = reports.groupBy(
        "station_id",
        year("day").alias("year"),
        month("day").alias("month"),
        "latitude",
        "longitude",
    ).agg(count("temperature").alias("readings"), F.sum("temperature").alias("total"))
    summaries = (
        pinned(summaries)
        .dropna()
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    )

    median_coords = [
        percentile(name, 0.5, col("readings")) for name in ("latitude", "longitude")
    ]
    station_positions = summaries.groupBy(col("station_id").alias("entity")).agg(
        _to_cartesian(*median_coords).alias("position")
    )
    nearest_stations = nearest_neighbours(
        station_positions.withColumn("pool", lit(0)),
        NUM_NEAREST_STATIONS,
        metric=DistanceMetric(_chord_to_great_circle_metres, 2),
    )

    station_month_keys = ["station_id", "year", "month"]
    monthly_means = summaries.groupBy(*station_month_keys).agg(
        (F.sum("total") / F.sum("readings")).alias("mean")
    )
    normal = median("mean").over(Window.partitionBy("station_id", "month"))
    anomalies = pinned(
        monthly_means.select(
            *station_month_keys, (col("mean") - normal).alias("anomaly")
        )
    )
    neighbour_pairs = pinned(
        nearest_stations.select(col("entity").alias("watcher"), "neighbour")
    )
    neighbour_anomalies = lookup_join(
        neighbour_pairs, anomalies, {"station_id": col("neighbour")}
    )
    neighbour_stats = neighbour_anomalies.groupBy(
        col("watcher").alias("station_id"), "year", "month"
    ).agg(
        count("*").cast("int").alias("neighbours"), median("anomaly").alias("expected")
    )
    with_expected = anomalies.join(neighbour_stats, station_month_keys, "left").fillna(
        0, ["neighbours"]
    )
    anomaly = col("anomaly")
    expected = col("expected")
    exceeds_threshold = (
        F.abs(anomaly - expected) > SUSPECT_THRESHOLD_KELVIN + ZERO_TOLERANCE
    )
    return with_expected.select(
        *station_month_keys,
        snap_to_zero(anomaly).alias("anomaly"),
        "neighbours",
        snap_to_zero(expected).alias("expected"),
        ((col("neighbours") >= MIN_REFERENCE_COUNT) & exceeds_threshold).alias(
            "suspect"
        ),
    )


def filled_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return each large town's monthly means from its first to its last month, with gaps imputed.

    An imputed value is the town's normal (the median of its means for that calendar month) plus the
    median anomaly of its region's towns in that month. A town's region is the most frequent one in
    its readings. ``source`` is ``observed``, ``estimated``, or ``missing`` if either term is null.
    """
    tables = Tables(spark, folder)
    readings = tables.readings(keep=["region_name"])
    keys = [*TOWN_YEAR_MONTH_KEYS, "region_name"]
    summaries = pinned(
        filter_valid_summaries(summarize_large_towns(readings, tables.census(), keys))
    )
    region_counts = summaries.dropna(subset=["region_name"]).groupBy(
        "entity", "region_name"
    )
    region_counts = region_counts.agg(F.sum("readings").alias("readings"))
    most_frequent_region = F.min(struct(-col("readings"), "region_name"))["region_name"]
    town_regions = region_counts.groupBy("entity").agg(
        most_frequent_region.alias("region")
    )

    monthly_means = merge_summaries(summaries, TOWN_YEAR_MONTH_KEYS).select(
        *TOWN_YEAR_MONTH_KEYS, "avg_reading"
    )
    month_index = col("year") * 12 + col("month") - 1
    month_ranges = monthly_means.groupBy("entity").agg(
        sequence(F.min(month_index), F.max(month_index)).alias("numbers")
    )
    dense_months = (
        month_ranges.join(town_regions, "entity", "left")
        .select("entity", "region", explode("numbers").alias("number"))
        .selectExpr(
            "entity", "int(number div 12) AS year", "number % 12 + 1 AS month", "region"
        )
        .join(monthly_means, list(TOWN_YEAR_MONTH_KEYS), "left")
    )
    mean = col("avg_reading")
    normal = col("normal")
    dense_months = pinned(
        dense_months.withColumn(
            "normal", median(mean).over(Window.partitionBy(*TOWN_MONTH_KEYS))
        )
    )

    region_month_keys = ["region", "year", "month"]
    anomalies = dense_months.select(
        *region_month_keys, (mean - normal).alias("anomaly")
    ).dropna()
    regional_anomalies = pinned(
        compute_medians(anomalies, region_month_keys, "anomaly")
    )
    estimate = normal + col("median")
    source = when(mean.isNotNull(), "observed").when(estimate.isNotNull(), "estimated")
    return lookup_join(
        dense_months, regional_anomalies, region_month_keys, "left"
    ).select(
        *TOWN_YEAR_MONTH_KEYS,
        coalesce(mean, estimate).alias("avg_reading"),
        source.otherwise("missing").alias("source"),
    )


def temperature_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each town's heat waves and cold snaps: three or more consecutive extreme days.

    A day is ``warm`` if at least 90% of the town's days in that calendar month, across all years,
    have a lower maximum, and ``cold`` if at least 90% have a higher minimum. A day without a
    temperature ends a spell. ``peak`` is the spell's most extreme temperature.
    """
    daily_extremes = (
        Tables(spark, folder)
        .readings()
        .groupBy("entity", "obs_date")
        .agg(F.max("reading").alias("high"), F.min("reading").alias("low"))
        .filter("if(high IS NULL, null, obs_date) IS NOT NULL")
    )
    # Window partitions hold one row per day, regardless of how many readings a town has.
    town_month_window = Window.partitionBy("entity", month("obs_date"))

    def exceeds_percentile(sort_order: Column) -> Column:
        milder_day_count = rank().over(town_month_window.orderBy(sort_order)) - 1
        return milder_day_count * 100 >= SPELL_PERCENTILE * count("*").over(
            town_month_window
        )

    flagged_days = daily_extremes.withColumns(
        {
            "warm": exceeds_percentile(asc("high")),
            "cold": exceeds_percentile(desc("low")),
        }
    )
    extreme_days = flagged_days.selectExpr(
        "entity",
        "obs_date",
        "stack(2, 'warm', warm, high, 'cold', cold, low) AS (kind, is_so, extreme)",
    ).filter("is_so")
    row_num = row_number().over(
        Window.partitionBy("entity", "kind").orderBy("obs_date")
    )
    with_run_id = extreme_days.withColumn("run", unix_date("obs_date") - row_num)
    spells = with_run_id.groupBy("entity", "kind", "run").agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        count("*").cast("int").alias("days"),
        when(col("kind") == "warm", F.max("extreme"))
        .otherwise(F.min("extreme"))
        .alias("peak"),
    )
    return spells.filter(col("days") >= MIN_SPELL_DAYS).drop("run")


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's town, to date town renames and mergers.

    A town is an integer code and a ``name_key``, which normalizes padding, case and Unicode form.
    Each station-day is assigned to the town with the most reports, with ties broken by lowest code
    and name. Each run of reporting days with the same town is a ``version``, and ``change`` gives
    the change type: ``first``, ``name``, ``code`` or ``both``. Reports missing a station, date,
    code or name are ignored.
    """
    raw_reports = Tables(spark, folder).read("weather_obs")
    raw_name_counts = raw_reports.groupBy(
        "station_id",
        parse_local_date("obs_date").alias("day"),
        parse_int("communes__code_").alias("code"),
        "communes__name_",
    ).count()
    with_name_key = raw_name_counts.withColumn(
        "name_key", name_key(col("communes__name_"))
    )
    by_station_day_town = (
        with_name_key.dropna()
        .filter("name_key != ''")
        .groupBy("station_id", "day", "code", "name_key")
    )
    rank_window = Window.partitionBy("station_id", "day").orderBy(
        desc("reports"), "code", "name_key"
    )
    daily_towns = (
        by_station_day_town.agg(F.sum("count").alias("reports"))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .selectExpr("station_id", "day", "struct(code, name_key) AS town")
    )
    return find_state_runs(daily_towns, "station_id", "day", "town").selectExpr(
        "station_id",
        "version",
        "town.*",
        "valid_from",
        "valid_to",
        "days",
        """CASE WHEN previous IS NULL THEN 'first'
                WHEN previous.code = town.code THEN 'name'
                WHEN previous.name_key = town.name_key THEN 'code'
                ELSE 'both' END AS change""",
    )


def temperature_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each large town's strongest temperature change point relative to other towns.

    A change point suggests a new station or a merger, which the main job would mistake for
    variability. The test runs on residuals: the monthly mean minus the town's mean for that
    calendar month, minus the median anomaly of all towns in that month. It requires twelve of the
    town's ``months`` on each side, and ``break_month`` is the first month after the change.
    """
    normal = avg("avg_reading").over(Window.partitionBy(*TOWN_MONTH_KEYS))
    anomalies = pinned(
        Tables(spark, folder)
        .monthly_means()
        .select(
            "entity",
            make_date("year", "month", lit(1)).alias("month"),
            (col("avg_reading") - normal).alias("anomaly"),
        )
    )
    median_anomalies = pinned(compute_medians(anomalies, ["month"], "anomaly"))
    residuals = lookup_join(anomalies, median_anomalies, ["month"]).selectExpr(
        "entity", "month", "anomaly - median AS residual"
    )
    change_points = detect_change_points(
        residuals, "entity", "month", "residual", MIN_SEGMENT_MONTHS
    )
    return change_points.withColumnsRenamed({"n": "months", "month": "break_month"})

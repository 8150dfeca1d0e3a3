"""Data quality checks on the input tables and their impact on the main job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    make_date,
    month,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from seasonvar.functions.names import normalize_name_spelling
from seasonvar.functions.parsing import parse_double, parse_int, parse_local_date
from seasonvar.functions.temperatures import infer_temperature_unit
from seasonvar.jobs.quarantine import quarantine
from seasonvar.operators.census import (
    POPULATION_THRESHOLD,
    aggregate_census_by_code,
    join_towns,
    get_large_towns,
)
from seasonvar.operators.cleaning import clean_observations
from seasonvar.operators.components import build_identity_groups
from seasonvar.operators.joins import lookup_join, flag_possible_matches
from seasonvar.operators.statistics import (
    TOWN_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    merge_summaries,
    filter_valid_summaries,
    summarize,
)
from seasonvar.plans.tables import Tables
from seasonvar.workspace import pinned, new_scratch_path

HEAVY_HITTER_PERCENT = 1
SKETCH_BITS = 14

# Maximum number of days between a reading and its delivery for each delay bucket.
DELAY_CLASSES = {
    "within_a_day": 1,
    "within_a_week": 7,
    "within_a_month": 31,
    "within_a_year": 366,
}


def observation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the archive into accepted and rejected rows; return the latter with the reason."""
    accepted_path = new_scratch_path(spark, "accepted")
    rejected_path = new_scratch_path(spark, "rejected")
    quarantine(Tables(spark, folder).read("weather_obs"), accepted_path, rejected_path)
    return spark.read.parquet(rejected_path)


def _weighted_count_if(condition: str) -> Column:
    """Count the rows that match the condition, weighting each by its ``count`` column."""
    return F.sum(when(expr(condition), col("count")).otherwise(0))


def observation_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw archive column in one scan: nulls, cardinality, length and numeric range.

    Values are pre-aggregated, so each distinct string is parsed only once.
    """
    raw_df = Tables(spark, folder).read("weather_obs")
    unpivoted_df = raw_df.unpivot([], raw_df.columns, "column_name", "text")
    value_counts = unpivoted_df.groupBy("column_name", "text").count()
    placeholder_df = spark.range(1).select(
        explode(lit(raw_df.columns)), lit(None), lit(0)
    )
    parsed_df = value_counts.union(placeholder_df).withColumn(
        "number", parse_int("text")
    )
    return parsed_df.groupBy("column_name").agg(
        _weighted_count_if("text IS NULL").alias("null_values"),
        _weighted_count_if("text = ''").alias("empty_values"),
        count("text").alias("distinct_values"),
        F.max(length("text")).alias("max_length"),
        _weighted_count_if("number IS NOT NULL").alias("numeric_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def _count_rows_per_town(rows: DataFrame, code: str) -> DataFrame:
    """Count ``observations`` per integer ``town`` code, parsing each distinct raw code once."""
    raw_code_counts = rows.groupBy(code).count()
    by_town = raw_code_counts.groupBy(parse_int(code).alias("town"))
    return by_town.agg(F.sum("count").alias("observations"))


def census_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate census codes and the join fan-out they cause.

    The join emits a reading once per census row that passes the threshold. ``extra_rows`` counts
    the duplicates, which bias the mean of a name that is shared with other towns.
    """
    tables = Tables(spark, folder)
    duplicate_codes = aggregate_census_by_code(tables.census()).filter(
        col("census_rows") > 1
    )
    joined_df = duplicate_codes.join(
        _count_rows_per_town(tables.readings(), "code"), "town", "left"
    )
    extra_copies = greatest(col("passing_rows") - 1, lit(0))
    return (
        joined_df.fillna(0, ["observations"])
        .withColumn("extra_rows", col("observations") * extra_copies)
        .withColumnRenamed("town", "code")
    )


def unmatched_town_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes excluded from the statistics, with the reason and dropped row count.

    A code is excluded if it cannot be parsed, is missing from the census, has no valid population,
    or is below the population threshold. ``first_name`` is one of its town names, for reference.
    """
    tables = Tables(spark, folder)
    code_counts = (
        tables.readings()
        .groupBy("code", "entity")
        .count()
        .groupBy("code")
        .agg(F.sum("count").alias("observations"), F.min("entity").alias("first_name"))
    )
    reason = (
        when(parse_int("code").isNull(), "unreadable_code")
        .when(isnull("town"), "not_in_census")
        .when(isnull("max_population"), "no_population")
        .when(col("max_population") < POPULATION_THRESHOLD, "below_threshold")
    )
    return (
        join_towns(code_counts, aggregate_census_by_code(tables.census()), "left")
        .select("code", reason.alias("reason"), "observations", "first_name")
        .filter(col("reason").isNotNull())
    )


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count after each stage of the main job, computed in one scan.

    The row-level stages are ``read``, ``named``, ``joined`` (to the census) and ``large_town``. The
    aggregate stages are ``monthly``, ``town_months`` and ``clustered`` (at least two years of data).
    """
    tables = Tables(spark, folder)
    typed_df = clean_observations(tables.read("weather_obs"))
    summaries = summarize(typed_df, ["code", *TOWN_YEAR_MONTH_KEYS])
    named_count = when(isnotnull("entity"), col("observations")).otherwise(0)
    large_town_count = named_count * coalesce("passing_rows", lit(0))
    monthly_counts = (
        join_towns(summaries, aggregate_census_by_code(tables.census()), "left")
        .groupBy(*TOWN_YEAR_MONTH_KEYS)
        .agg(
            F.sum("observations").alias("read"),
            F.sum(named_count).alias("named"),
            F.sum(named_count * coalesce("census_rows", lit(1))).alias("joined"),
            F.sum(large_town_count).alias("large_town"),
            bool_or((large_town_count > 0) & (col("readings") > 0)).alias("measured"),
        )
    )

    def sum_stage_counts(*stages: str) -> list[Column]:
        return [coalesce(F.sum(stage), lit(0)).alias(stage) for stage in stages]

    row_stages = ("read", "named", "joined", "large_town")
    town_month_counts = monthly_counts.groupBy(*TOWN_MONTH_KEYS).agg(
        *sum_stage_counts(*row_stages),
        count_if(col("large_town") > 0).alias("monthly"),
        count_if("measured").alias("years"),
    )
    totals = town_month_counts.agg(
        *sum_stage_counts(*row_stages, "monthly"),
        count_if(col("monthly") > 0).alias("town_months"),
        count_if(col("years") >= 2).alias("clustered"),
    )
    return totals.unpivot([], totals.columns, "stage", "row_count")


def namesake_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct large towns that the main job merges because they share a name.

    There is one row per name and code. Widely differing means under one name indicate a name
    collision that inflates its variability.
    """
    tables = Tables(spark, folder)
    summaries = summarize(tables.readings(), ["entity", "code"])
    towns = merge_summaries(
        join_towns(summaries, get_large_towns(tables.census())), ["entity", "town"]
    )
    code = col("town").alias("code")
    towns = pinned(towns.select("entity", code, "observations", "avg_reading"))
    codes_per_name = towns.groupBy("entity").agg(count("*").alias("name_codes"))
    return lookup_join(towns, codes_per_name.filter(col("name_codes") > 1), ["entity"])


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return name variants that the main job treats as separate towns, with their canonical name.

    Variants differ in padding, case or Unicode form. The canonical name has the most readings.
    """
    readings = Tables(spark, folder).readings()
    name_counts = pinned(
        readings.groupBy("entity").agg(count("*").alias("observations"))
    )
    normalized_df = name_counts.withColumn(
        "name", normalize_name_spelling(col("entity"))
    )
    most_frequent_name = F.min(struct(-col("observations"), "entity")).entity
    canonical_names = normalized_df.groupBy("name").agg(
        most_frequent_name.alias("usual_name")
    )
    variants = normalized_df.join(canonical_names, "name").filter(
        col("entity") != col("usual_name")
    )
    return variants.select("entity", "usual_name", "observations")


def implausible_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations that report Celsius or out-of-range values, which are read as kelvin."""
    raw_df = Tables(spark, folder).read("weather_obs")
    value_counts = raw_df.groupBy("station_id", "temperature").count()
    unit_counts = value_counts.withColumn(
        "degrees", parse_double("temperature")
    ).select(
        "station_id", "count", infer_temperature_unit(col("degrees")).alias("unit")
    )
    station_counts = unit_counts.groupBy("station_id").agg(
        _weighted_count_if("unit IS NOT NULL").alias("readings"),
        _weighted_count_if("unit = 'celsius'").alias("in_celsius"),
        _weighted_count_if("unit = 'neither'").alias("impossible"),
    )
    return station_counts.filter(col("in_celsius") + col("impossible") > 0)


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how late the feed's readings arrive, to show when a month can be considered final.

    There is one row per month of receipt and delay bucket.
    """
    feed = Tables(spark, folder).read("weather_feed")
    deliveries = feed.groupBy(
        "delivery_id", "received_at", "withdrawn", "obs_date"
    ).count()
    delay_days = datediff("received_at", "day")
    delay_bucket = when(isnull("day"), "undated")
    for label, max_days in DELAY_CLASSES.items():
        delay_bucket = delay_bucket.when(delay_days <= max_days, label)
    return (
        deliveries.withColumn("day", parse_local_date("obs_date"))
        .withColumn("delay", delay_bucket.otherwise("later"))
        .groupBy(trunc("received_at", "month").alias("received"), "delay")
        .agg(
            count("*").alias("deliveries"),
            count_if("withdrawn").alias("withdrawals"),
            F.sum(col("count") - 1).alias("redeliveries"),
        )
    )


def sparse_town_months(spark: SparkSession, folder: str) -> DataFrame:
    """The town-months with temperatures in fewer than two years, which stop a strict run."""
    usable_year = when(col("readings") > 0, col("year"))
    town_months = (
        Tables(spark, folder)
        .monthly()
        .groupBy(*TOWN_MONTH_KEYS)
        .agg(
            count(usable_year).cast("int").alias("usable_years"),
            F.max(usable_year).alias("only_year"),
            F.sum("observations").alias("observations"),
        )
    )
    return town_months.filter(col("usable_years") < 2)


def repeated_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate reports in the archive, flagging those with conflicting temperatures.

    A first pass counts rows per hash of station and timestamp, so only candidate duplicates are
    grouped. Versions of a report are distinguished by temperature and a 128-bit fingerprint of the
    other columns, which avoids shuffling wide rows and long remarks.
    """
    report_keys = ["station_id", "obs_date"]
    raw_df = Tables(spark, folder).read("weather_obs").dropna(subset=report_keys)
    hashed_df = raw_df.withColumn("report_hash", xxhash64(*report_keys))
    duplicate_hashes = hashed_df.groupBy("report_hash").count().filter(col("count") > 1)
    # False positives are removed by the final filter on the exact count.
    candidates = flag_possible_matches(
        hashed_df, duplicate_hashes, ["report_hash"], "possible"
    ).filter("possible")
    other_columns = [
        name for name in raw_df.columns if name not in (*report_keys, "temperature")
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        [*other_columns, *[f"isnull({name})" for name in other_columns]]
    )
    fingerprint_exprs = [
        f"xxhash64({salt}, {hash_inputs}) AS half_{salt}" for salt in (0, 1)
    ]
    fingerprints = candidates.selectExpr(
        *report_keys, "temperature", *fingerprint_exprs
    )
    versions = fingerprints.groupBy(*fingerprints.columns).count()
    reports = (
        versions.withColumn("degrees", parse_double("temperature"))
        .groupBy(*report_keys)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("degrees").alias("min_temperature"),
            F.max("degrees").alias("max_temperature"),
        )
    )
    has_conflict = ~col("min_temperature").eqNullSafe(col("max_temperature"))
    return reports.filter(col("copies") > 1).withColumn("conflict", has_conflict)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps of consecutive months without a temperature in each town's history.

    Each missing month removes one year of history for that calendar month. ``gap_start`` and
    ``gap_end`` are the first days of the first and last missing months.
    """
    valid_summaries = filter_valid_summaries(
        summarize(Tables(spark, folder).readings(), TOWN_YEAR_MONTH_KEYS)
    )
    months = valid_summaries.select(
        "entity", make_date("year", "month", lit(1)).alias("start")
    )
    previous_start = lag("start").over(Window.partitionBy("entity").orderBy("start"))

    def to_month_index(date_column: str) -> Column:
        return year(date_column) * 12 + month(date_column)

    gaps = months.withColumn("previous", previous_start).select(
        "entity",
        add_months("previous", 1).alias("gap_start"),
        add_months("start", -1).alias("gap_end"),
        (to_month_index("start") - to_month_index("previous") - 1).alias(
            "missing_months"
        ),
    )
    return gaps.filter(col("missing_months") > 0)


def town_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of town codes linked by shared names, renames and mergers.

    A component with one code and one name gives the same result whether readings are grouped by
    name or by code. For all other components, the choice of grouping key matters.
    """
    named_readings = Tables(spark, folder).readings().filter(col("entity") != "")
    # Materialize the distinct pairs first so that codes are parsed once per pair, not per reading.
    name_code_pairs = pinned(named_readings.select("entity", "code").distinct())
    return build_identity_groups(
        name_code_pairs.withColumn("code", parse_int("code")).dropna()
    )


def heavy_town_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes with at least 1% of the readings, which skew joins and aggregations.

    The counts are exact: partial aggregation reduces a hot key as effectively as a sketch would.
    """
    counts = _count_rows_per_town(
        Tables(spark, folder).read("weather_obs"), "communes__code_"
    )
    counts = pinned(counts).dropna().toDF("code", "estimated_rows")
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        col("estimated_rows") * 100 >= col("total_rows") * HEAVY_HITTER_PERCENT
    )


def approx_monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reporting stations and towns per month and per year.

    Yearly rows have a null month and come from the union of the monthly HyperLogLog sketches.
    """
    readings = clean_observations(
        Tables(spark, folder).read("weather_obs"), keep=["station_id"]
    )

    def build_hll_sketch(column_name: str) -> Column:
        # Hash the values first because sketches ignore empty strings.
        return hll_sketch_agg(
            when(isnotnull(column_name), xxhash64(column_name)), SKETCH_BITS
        )

    monthly_sketches = readings.groupBy("year", "month").agg(
        count("*").alias("rows"),
        build_hll_sketch("station_id").alias("ids"),
        build_hll_sketch("entity").alias("names"),
    )
    coverage_df = monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(
        F.sum("rows").alias("observations"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("stations"),
        hll_sketch_estimate(hll_union_agg("names")).alias("towns"),
    )
    return coverage_df.filter(col("year").isNotNull())

"""Clustering variants and model diagnostics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from seasonvar.operators.clustering import (
    ClusterModel,
    KMeansSettings,
    fit_clusters,
    fit_kmeans_models,
)
from seasonvar.operators.diagnostics import (
    compute_label_overlaps,
    compute_silhouette,
    standardize_columns,
    flag_outliers,
)
from seasonvar.operators.lloyd import init_evenly_spaced_centres, run_lloyd_iterations
from seasonvar.operators.statistics import (
    DEVIATION_COLUMNS,
    MONTHS,
    TOWN_MONTH_KEYS,
    YEAR_PROFILE_COLUMNS,
    compute_interannual_variability,
    filter_sufficient_history,
    build_year_profiles,
)
from seasonvar.plans.tables import Tables
from seasonvar.workspace import pinned, new_scratch_path

CENTRE_COLUMNS = ("centre_avg", "centre_min", "centre_max")
Z_SCORE_COLUMNS = ("z_avg", "z_min", "z_max")
CLUSTER_COUNTS = (2, 5, 10, 15, 20)
SEEDS = (1, 2, 3, 4, 5)
EARLY_PERIOD_END_YEAR = 2016


def _describe_clusters(model: ClusterModel, points: DataFrame) -> DataFrame:
    return model.describe(points).select(
        "prediction",
        *[
            col("centre")[index].alias(name)
            for index, name in enumerate(CENTRE_COLUMNS)
        ],
        col("size").alias("town_months"),
        "cost",
    )


def cluster_centres(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a ten-cluster model, and return each cluster's centre, size and cost.

    The cost is the within-cluster sum of squared distances. If ``model_path`` is omitted, the
    model is saved to the shared directory.
    """
    points = Tables(spark, folder).points()
    model = fit_clusters(points)
    model.save(spark, model_path or new_scratch_path(spark, "model"))
    return _describe_clusters(model, points)


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster centres, sizes and costs for several values of k, for model selection."""
    points = Tables(spark, folder).points()
    models = fit_kmeans_models(points, [KMeansSettings(k=k) for k in CLUSTER_COUNTS])
    cluster_summaries = [
        _describe_clusters(model, points).select(lit(k).alias("k"), "*")
        for k, model in zip(CLUSTER_COUNTS, models)
    ]
    return reduce(DataFrame.union, cluster_summaries)


def cluster_count_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the silhouette score for each k. Unlike cost, it does not always improve with k."""
    points = Tables(spark, folder).points()
    models = fit_kmeans_models(points, [KMeansSettings(k=k) for k in CLUSTER_COUNTS])
    scores = [
        (k, compute_silhouette(points, model))
        for k, model in zip(CLUSTER_COUNTS, models)
    ]
    return spark.createDataFrame(scores, "k int, silhouette double")


def clusters_from_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means with deterministic initial centres derived from the data.

    Labels are reproducible regardless of the Spark cluster or partitioning.
    """
    points = Tables(spark, folder).points()
    settings = KMeansSettings()
    initial_centres = init_evenly_spaced_centres(points, settings.k)
    return run_lloyd_iterations(
        points, initial_centres, settings.max_iterations
    ).assign(points)


def standardized_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster on z-scores so the min and max features do not dominate the mean feature."""
    points = standardize_columns(
        Tables(spark, folder).points(), dict(zip(DEVIATION_COLUMNS, Z_SCORE_COLUMNS))
    )
    return fit_clusters(points, features=Z_SCORE_COLUMNS).assign(points)


def whole_town_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster towns instead of town-months, using the 36 features of their full-year profiles."""
    profiles = pinned(build_year_profiles(Tables(spark, folder).features()))
    model = fit_clusters(profiles, features=YEAR_PROFILE_COLUMNS, keys=["entity"])
    mean_std_avg = sum(col(f"std_avg_{month:02d}") for month in MONTHS) / len(MONTHS)
    return model.assign(profiles).select(
        "entity", mean_std_avg.alias("mean_std_avg"), "prediction"
    )


def saved_model_scoring(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a model on the years through 2016, then reload it and score both periods.

    A town-month with different labels in the two periods has changed its variability pattern.
    """
    period = when(col("year") <= EARLY_PERIOD_END_YEAR, "early").otherwise("late")
    monthly_stats = Tables(spark, folder).monthly().withColumn("period", period)
    points = pinned(
        filter_sufficient_history(
            compute_interannual_variability(monthly_stats, ["period", *TOWN_MONTH_KEYS])
        )
    )
    model_path = model_path or new_scratch_path(spark, "model")
    model = fit_clusters(points.filter(col("period") == "early"))
    model.required(f"the years up to {EARLY_PERIOD_END_YEAR}").save(spark, model_path)
    return ClusterModel.load(spark, model_path).assign(points)


def cluster_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count town-months for each pair of early-period and late-period cluster labels.

    A null label means the town-month has insufficient history in that period.
    """
    predictions = saved_model_scoring(spark, folder)
    transitions = (
        predictions.groupBy(*TOWN_MONTH_KEYS)
        .pivot("period", ["early", "late"])
        .max("prediction")
    )
    return transitions.groupBy("early", "late").agg(count("*").alias("town_months"))


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag town-months far from their cluster's mean: likely faulty sensors or merged towns."""
    points = Tables(spark, folder).points()
    return flag_outliers(points, fit_clusters(points))


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the stability of each town-month's cluster membership across random seeds.

    Fits one model for each of five seeds. An ``overlap`` of 1 means the cluster has the same
    members as with the first seed; a low value means it is an artifact of the initialization.
    """
    points = Tables(spark, folder).points()
    models = fit_kmeans_models(points, [KMeansSettings(seed=seed) for seed in SEEDS])
    return compute_label_overlaps(points, dict(zip(SEEDS, models)), TOWN_MONTH_KEYS)

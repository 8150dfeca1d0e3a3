"""Feature scaling and cluster quality diagnostics for k-means."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    var_pop,
)

from seasonvar.functions.numbers import ZERO_TOLERANCE
from seasonvar.operators.clustering import ClusterModel, assemble_features
from seasonvar.workspace import pinned

OUTLIER_FACTOR = 3


def standardize_columns(
    points: DataFrame, output_names: Mapping[str, str]
) -> DataFrame:
    """Z-score and rename each column in ``output_names``. Constant columns become 0."""
    moments = points.agg(
        *[array(avg(name), stddev_samp(name)) for name in output_names]
    ).first()
    z_scores = {
        name: (
            (col(name) - mean) / stddev
            if stddev and stddev >= ZERO_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(output_names, moments)
    }
    return points.withColumns(z_scores).withColumnsRenamed(dict(output_names))


def flag_outliers(points: DataFrame, model: ClusterModel) -> DataFrame:
    """Assign points to clusters, and add ``distance`` to the cluster mean and ``is_outlier``.

    A point is an outlier if its distance exceeds three times the root mean square of all distances.
    """
    labelled = model.assign(points)
    cluster_stats = labelled.groupBy("prediction").agg(
        count("*").alias("size"),
        array(*map(avg, model.features)).alias("mean"),
        sum(map(var_pop, model.features)).alias("variance"),
    )
    stats = {row.prediction: row for row in cluster_stats.collect()}
    means = [
        tuple(stats[i].mean) if i in stats else c for i, c in enumerate(model.centres)
    ]
    num_points = sum(row.size for row in stats.values())
    rms_distance = math.sqrt(
        sum(row.size / num_points * row.variance for row in stats.values())
    )
    distance = sqrt(replace(model, centres=tuple(means)).squared_distance())
    return labelled.withColumn("distance", distance).withColumn(
        "is_outlier", col("distance") > OUTLIER_FACTOR * rms_distance + ZERO_TOLERANCE
    )


def compute_silhouette(points: DataFrame, model: ClusterModel) -> float | None:
    """Return the silhouette score (-1 to 1), or ``None`` if the model has fewer than two centres.

    Uses squared Euclidean distance, so Spark needs only per-cluster sums rather than pairwise
    distances.
    """
    if len(model.centres) < 2:
        return None
    return ClusteringEvaluator().evaluate(
        assemble_features(model.assign(points), model.features)
    )


def compute_label_overlaps(
    points: DataFrame, models: Mapping[int, ClusterModel], keys: Sequence[str]
) -> DataFrame:
    """Label the points with each ``seed``'s model and compare against the first model's labels.

    ``overlap`` is the Jaccard similarity of a point's two clusters. It is computed from the label
    contingency table, whose size depends on the number of centres rather than the number of points.
    """
    seeds = [str(seed) for seed in models]
    for seed, model in zip(seeds, models.values()):
        points = model.assign(points, label=seed)
    labelled = (
        pinned(points.select(*keys, *seeds))
        .withColumn("first", col(seeds[0]))
        .unpivot([*keys, "first"], seeds, "seed", "prediction")
        .withColumn("seed", col("seed").cast("int"))
    )

    def cluster_size(label_col: str) -> Column:
        return F.sum("count").over(Window.partitionBy("seed", label_col))

    pair_keys = ["seed", "prediction", "first"]
    union_size = cluster_size("prediction") + cluster_size("first") - col("count")
    overlaps = (
        labelled.groupBy(*pair_keys)
        .count()
        .withColumn("overlap", col("count") / union_size)
    )
    return labelled.join(broadcast(overlaps), pair_keys).select(
        "seed", *keys, "prediction", "overlap"
    )

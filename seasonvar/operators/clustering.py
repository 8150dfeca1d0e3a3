"""K-means over feature columns: training, cluster assignment, summaries and persistence."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr, from_json, get, lit, posexplode

from seasonvar.functions.names import quoted
from seasonvar.functions.numbers import ZERO_TOLERANCE
from seasonvar.operators.statistics import DEVIATION_COLUMNS, TOWN_MONTH_KEYS
from seasonvar.sources.files import SUCCESS_MARKER_OPTIONS

POINTS_PER_PARTITION = 25_000
MAX_PARTITIONS = 8_192
_MAX_CONCURRENT_FITS = 5
_MODEL_SCHEMA = "prediction int, centre array<double>, features array<string>"

Centre = tuple[float, ...]


class EmptyTrainingSetError(ValueError):
    """Raised when no row has a complete set of features."""


@dataclass(frozen=True)
class KMeansSettings:
    """Hyperparameters for Euclidean k-means with k-means|| initialization."""

    k: int = 10
    max_iterations: int = 100
    init_steps: int = 10
    seed: int = 1


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres over a set of feature columns. A cluster's label is its centre's index."""

    features: tuple[str, ...]
    centres: tuple[Centre, ...]

    def _all_centres(self) -> Column:
        return from_json(lit(json.dumps(self.centres)), "array<array<double>>")

    def _squared_distances(self) -> Column:
        """Return an array of the squared distances to each centre.

        The sums are unrolled because Spark generates code for arithmetic but interprets lambdas.
        """

        def build_distance_sql(centre: Centre) -> str:
            coordinates = zip(map(quoted, self.features), centre)
            return " + ".join(
                f"pow({name} - double('{value}'), 2)" for name, value in coordinates
            )

        return expr(f"array({', '.join(map(build_distance_sql, self.centres))})").cast(
            "array<double>"
        )

    def assign(self, points: DataFrame, label: str = "prediction") -> DataFrame:
        """Add the label of each row's nearest centre, breaking ties by lowest index.

        The label is -1 if the row has a null feature or the model has no centres.
        """
        cases = [
            f"WHEN _squared[{index}] <= _least THEN {index}"
            for index in range(len(self.centres))
        ]
        nearest_sql = f"CASE {' '.join(cases)} ELSE -1 END" if cases else "-1"
        return (
            points.withColumn("_squared", self._squared_distances())
            .withColumn("_least", array_min("_squared") + ZERO_TOLERANCE)
            .withColumn(label, expr(nearest_sql))
            .drop("_squared", "_least")
        )

    def centre(self) -> Column:
        """Return the centre of each row's ``prediction`` cluster."""
        return get(self._all_centres(), "prediction")

    def squared_distance(self) -> Column:
        """Return each row's squared distance to the centre of its ``prediction`` cluster."""
        return get(self._squared_distances(), "prediction")

    def cost(self, points: DataFrame) -> float:
        """Return the sum of squared distances from the points to their nearest centres."""
        return self.assign(points).agg(F.sum(self.squared_distance())).first()[0] or 0.0

    def numbered_like(self, reference: ClusterModel) -> ClusterModel:
        """Align cluster labels with ``reference`` by greedily matching the nearest centres."""
        centres_by_label: dict[int, Centre] = {}
        pairs = itertools.product(range(len(reference.centres)), sorted(self.centres))
        for label, centre in sorted(
            pairs, key=lambda p: math.dist(reference.centres[p[0]], p[1])
        ):
            if (
                label not in centres_by_label
                and centre not in centres_by_label.values()
            ):
                centres_by_label[label] = centre
        matched = [centres_by_label[label] for label in sorted(centres_by_label)]
        unmatched = [centre for centre in self.centres if centre not in matched]
        return ClusterModel(self.features, (*matched, *unmatched))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its ``prediction`` and ``centre``."""
        single_row_df = spark.range(1, numPartitions=1)
        return single_row_df.select(
            posexplode(self._all_centres()).alias("prediction", "centre")
        )

    def describe(self, points: DataFrame) -> DataFrame:
        """Return one row per cluster with its ``centre``, ``size`` and ``cost``.

        The cost is the within-cluster sum of squares. Empty clusters have zero size and cost.
        """
        assignments_df = self.assign(points).select(
            "prediction", lit(1).alias("size"), self.squared_distance().alias("cost")
        )
        placeholders_df = self.to_frame(points.sparkSession).select(
            "prediction", lit(0), lit(0.0)
        )
        grouped = assignments_df.union(placeholders_df).groupBy("prediction")
        clusters_df = grouped.agg(
            F.sum("size").alias("size"), F.sum("cost").alias("cost")
        )
        return clusters_df.withColumn("centre", self.centre())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small Parquet table, overwriting any existing one."""
        model_df = self.to_frame(spark).withColumn("features", lit(list(self.features)))
        model_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        if not rows:
            raise EmptyTrainingSetError(f"The model at {path} has no centres.")
        return cls(tuple(rows[0].features), tuple(tuple(row.centre) for row in rows))

    def required(self, dataset_name: str) -> ClusterModel:
        """Return this model, or raise ``EmptyTrainingSetError`` if it has no centres."""
        if not self.centres:
            raise EmptyTrainingSetError(
                f"Nothing to cluster in {dataset_name}: no town that reaches the population threshold has "
                "temperatures for the same month in at least two years."
            )
        return self


def assemble_features(
    points: DataFrame, features: Sequence[str] = DEVIATION_COLUMNS
) -> DataFrame:
    """Assemble the feature columns, unscaled and in order, into the vector column ``features``."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        points
    )


def repartition_for_training(
    points: DataFrame, keys: Sequence[str], num_points: int
) -> DataFrame:
    """Repartition and sort the points deterministically by their keys.

    The k-means|| initialization samples per partition, so a seed alone does not make a fit
    reproducible.
    """
    num_partitions = min(math.ceil(num_points / POINTS_PER_PARTITION), MAX_PARTITIONS)
    return points.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def fit_kmeans_models(
    points: DataFrame,
    settings: Sequence[KMeansSettings],
    features: Sequence[str] = DEVIATION_COLUMNS,
    keys: Sequence[str] = TOWN_MONTH_KEYS,
) -> list[ClusterModel]:
    """Fit one model per ``settings`` entry concurrently. ``points`` must be cached or materialized.

    Centres are labelled in ascending order. A model has fewer than ``k`` centres if there are too
    few distinct points, and none if the input is empty.
    """
    num_points = points.count()
    if num_points == 0:
        return [ClusterModel(tuple(features), ()) for _ in settings]
    vectors_df = assemble_features(
        repartition_for_training(points, keys, num_points), features
    ).select("features")

    @inheritable_thread_target(points.sparkSession)
    def fit_model(params: KMeansSettings) -> ClusterModel:
        # The block solver fails when there are fewer distinct points than centres.
        kmeans_model = KMeans(
            solver="row",
            k=params.k,
            maxIter=params.max_iterations,
            initSteps=params.init_steps,
            seed=params.seed,
        ).fit(vectors_df)
        centres = sorted(
            tuple(centre.tolist()) for centre in kmeans_model.clusterCenters()
        )
        return ClusterModel(tuple(features), tuple(centres))

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        return list(pool.map(fit_model, settings))


def fit_clusters(
    points: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    features: Sequence[str] = DEVIATION_COLUMNS,
    keys: Sequence[str] = TOWN_MONTH_KEYS,
) -> ClusterModel:
    """Fit a single model; see :func:`fit_kmeans_models`."""
    return fit_kmeans_models(points, [settings], features, keys)[0]

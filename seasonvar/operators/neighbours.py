"""Exact and approximate k-nearest-neighbour search without an all-pairs comparison.

Points are rows of ``pool``, ``entity`` and ``position`` (an array of doubles); neighbours come from
the same pool. Spark groups points into blocks of bounded size, and NumPy computes the distances
within them. In low dimensions, each point queries the cells that may contain its neighbours, which
is exact. In high dimensions, where few cells can be pruned, NN-Descent compares neighbours of
neighbours until a target recall is reached (Dong et al., "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", WWW 2011).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from seasonvar.functions.numbers import ZERO_TOLERANCE, RANKING_DECIMALS, for_ranking
from seasonvar.operators.cells import CELL_KEYS, CellPartitioner, pack_cell_rows
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 96
POINTS_PER_BLOCK = 1_024
RECALL_SAMPLE_SIZE = 400

_FLOAT_TOLERANCE = 1e-12
_DISTANCE_SENTINEL = 1e100
_LOW_DIMENSION_LIMIT = 8
_NUM_PROJECTIONS = 16
_PLANES_PER_PROJECTION = 32
_KEPT_PER_WANTED = 4
# If an iteration improves recall by less than this, the next one also uses new random projections.
_STALLED = 0.02
_LINK_SCHEMA = "id long, neighbour long, distance double"


class DistanceMetric(NamedTuple):
    """The output transform for Euclidean distances, and the tolerance within which two may tie."""

    reported: Callable[[Column], Column] = for_ranking
    tie: float = 2 * 10.0**-RANKING_DECIMALS


def _squared_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances.

    Low dimensions use per-axis differences; high dimensions use a faster but less precise matrix
    product.
    """
    if queries.shape[1] <= _LOW_DIMENSION_LIMIT:
        return sum((a[:, None] - b) ** 2 for a, b in zip(queries.T, targets.T))
    sq_norms = (queries**2).sum(axis=1)[:, None] + (targets**2).sum(axis=1)
    return np.maximum(sq_norms - 2 * queries @ targets.T, 0)


def _find_nearest_targets(
    queries: np.ndarray, targets: np.ndarray, k: int, tie_tolerance: float
):
    """Return index pairs and distances of each query's ``k + 1`` nearest targets, including ties.

    One extra target is kept because the query point itself may be among the targets.
    """
    sq_dists = _squared_distances(queries, targets)
    kth = min(k, len(targets) - 1)
    radii = (
        np.sqrt(np.partition(sq_dists, kth, axis=1)[:, kth]) * (1 + _FLOAT_TOLERANCE)
        + tie_tolerance
    )
    rows, columns = np.nonzero(sq_dists <= radii[:, None] ** 2)
    return rows, columns, np.linalg.norm(queries[rows] - targets[columns], axis=1)


def _flat_map_rows(
    df: DataFrame, row_fn: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply ``row_fn`` to each row and concatenate the column arrays it returns."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if results := [row_fn(*row) for row in batch.itertuples(index=False)]:
                yield pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*results)))))

    return df.mapInPandas(map_batches, schema)


def _flatten_positions(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("position", flatten("position"))


def _with_search_radii(
    blocks: DataFrame, k: int, dimensions: int, tie_tolerance: float
) -> DataFrame:
    """Return each point with a search ``radius`` that covers ``k`` neighbours in its own block."""

    def compute_radii(
        pool: int, entities: np.ndarray, flat_positions: np.ndarray
    ) -> tuple:
        positions = flat_positions.reshape(len(entities), -1)
        radii = np.full(len(entities), 0.0 if len(entities) > k else _DISTANCE_SENTINEL)
        rows, _, distances = _find_nearest_targets(
            positions, positions, k, tie_tolerance
        )
        np.maximum.at(radii, rows, distances * (1 + _FLOAT_TOLERANCE) + tie_tolerance)
        return np.full(len(entities), pool), entities, radii, *positions.T

    axes = [f"axis_{axis}" for axis in range(dimensions)]
    schema = ", ".join(
        ["pool int, entity string, radius double", *[f"{a} double" for a in axes]]
    )
    points = _flat_map_rows(blocks.drop("cell"), compute_radii, schema)
    return points.withColumn("position", array(*axes)).drop(*axes)


def _measure_meetings(
    block_pairs: DataFrame, k: int, tie_tolerance: float
) -> DataFrame:
    """Compute distances between paired query and target blocks, keeping only top-k candidates."""

    def find_candidates(
        pool, query_names, queries, radii, target_names, targets
    ) -> tuple:
        queries = queries.reshape(len(query_names), -1)
        targets = targets.reshape(len(target_names), -1)
        rows, columns, distances = _find_nearest_targets(
            queries, targets, k, tie_tolerance
        )
        is_candidate = (distances <= radii[rows]) & (
            query_names[rows] != target_names[columns]
        )
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        return (
            np.full(len(rows), pool),
            query_names[rows],
            target_names[columns],
            distances[is_candidate],
        )

    return _flat_map_rows(
        block_pairs,
        find_candidates,
        "pool int, entity string, neighbour string, distance double",
    )


def _keep_k_nearest(links: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    nearest_first = Window.partitionBy(*partition_cols).orderBy("distance", "neighbour")
    return links.withColumn("place", row_number().over(nearest_first)).where(
        col("place") <= k
    )


def _search_deduplicated_positions(
    points: DataFrame, k: int, search_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Search at most ``k + 1`` points per position, and copy results to the remaining duplicates.

    Ties are broken by name, so any further points at the same position are never selected as
    neighbours, and they all have the same neighbours as the last retained point. ``search_fn``
    receives the retained points and their count.
    """
    columns = ["pool", "entity", "place", "neighbour", "distance"]
    points = pinned(points)
    duplicate_rank = row_number().over(
        Window.partitionBy("pool", "position").orderBy("entity")
    )
    retained = pinned(
        points.withColumn("seat", duplicate_rank).where(col("seat") <= k + 1)
    )
    num_points, num_capped_positions = retained.selectExpr(
        "count(*)", f"count_if(seat = {k + 1})"
    ).first()
    results = search_fn(retained.drop("seat"), num_points).select(*columns)
    if not num_capped_positions:
        return results

    representatives = retained.where(col("seat") == k + 1).drop("seat")
    results = pinned(results)
    renames = {"entity": "stand_in"}
    duplicates = lookup_join(
        points, representatives.withColumnsRenamed(renames), ["pool", "position"]
    )
    excluded = duplicates.where(col("entity") > col("stand_in")).drop("position")
    copied_results = lookup_join(
        excluded, results.withColumnsRenamed(renames), ["pool", "stand_in"]
    )
    return results.union(copied_results.select(*columns))


def nearest_neighbours(
    points: DataFrame,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
    dimensions: int = 3,
    metric: DistanceMetric = DistanceMetric(),
) -> DataFrame:
    """Return each point's exact ``k`` nearest neighbours in its pool, in up to six ``dimensions``.

    ``distance`` defaults to Euclidean, rounded to six decimals. ``place`` is the 1-based rank by
    distance and then ``neighbour`` name. In a pool of ``k`` points or fewer, all other points are
    returned.
    """

    def search(retained: DataFrame, num_points: int) -> DataFrame:
        partitioner = CellPartitioner(retained, num_points, dimensions, points_per_cell)
        blocks = pinned(
            _flatten_positions(
                pack_cell_rows(
                    partitioner.points, "entity", POINTS_PER_BLOCK, "position"
                )
            )
        )
        queries = partitioner.within_reach(
            _with_search_radii(blocks, k, dimensions, metric.tie)
        )
        queries = _flatten_positions(
            pack_cell_rows(queries, "entity", POINTS_PER_BLOCK, "position", "radius")
        )
        block_pairs = queries.toDF(*CELL_KEYS, "visitors", "origins", "radii").join(
            blocks, CELL_KEYS
        )
        candidates = _measure_meetings(block_pairs.drop("cell"), k, metric.tie)
        scored = candidates.withColumn("distance", metric.reported(col("distance")))
        return _keep_k_nearest(scored, k, "pool", "entity")

    return _search_deduplicated_positions(points, k, search)


def _measure_groups(groups: DataFrame, k: int) -> DataFrame:
    """Link each point to its ``k`` nearest group members that are closer than its ``bound``.

    A pair is compared only if at least one of its points is marked ``fresh``.
    """

    def local_join(
        ids: np.ndarray,
        flat_positions: np.ndarray,
        bounds: np.ndarray,
        is_new: np.ndarray,
    ) -> tuple:
        positions = flat_positions.reshape(len(ids), -1)
        results = []
        for query_mask, target_mask in (is_new, slice(None)), (~is_new, is_new):
            rows, columns, distances = _find_nearest_targets(
                positions[query_mask], positions[target_mask], k, 0
            )
            endpoints = ids[query_mask][rows], ids[target_mask][columns]
            is_candidate = (distances < bounds[query_mask][rows]) & (
                endpoints[0] != endpoints[1]
            )
            results.append([column[is_candidate] for column in (*endpoints, distances)])
        return tuple(map(np.concatenate, zip(*results)))

    return _flat_map_rows(_flatten_positions(groups), local_join, _LINK_SCHEMA)


def _build_candidate_groups(members: DataFrame, *keys: Column | str) -> DataFrame:
    member = struct("id", "position", "bound", "fresh")
    groups = members.groupBy(*keys).agg(collect_list(member).alias("all"))
    groups = groups.select("all.id", "all.position", "all.bound", "all.fresh")
    return groups.where("array_contains(fresh, true)")


def _merge_nearest_links(
    links: DataFrame, found: DataFrame, max_neighbours: int
) -> DataFrame:
    """Merge ``found`` into ``links``, keeping each point's nearest; ``fresh`` marks new links."""
    combined = links.selectExpr("id", "neighbour", "distance", "false AS fresh")
    combined = combined.union(found.withColumn("fresh", lit(True))).groupBy(
        "id", "neighbour"
    )
    deduplicated = combined.agg(
        F.min("distance").alias("distance"), F.min("fresh").alias("fresh")
    )
    return pinned(_keep_k_nearest(deduplicated, max_neighbours, "id"))


def _group_by_random_projections(
    points: DataFrame, sample: np.ndarray, size: int, rng: np.random.Generator
) -> DataFrame:
    """Sort the points by several random projections, and split each order into groups of ``size``.

    The sort key encodes which side of each random hyperplane a point lies on. Every hyperplane
    splits the sample at its median.
    """
    planes = rng.normal(
        size=(_NUM_PROJECTIONS, sample.shape[1], _PLANES_PER_PROJECTION)
    )
    medians = np.median(sample @ planes, axis=1, keepdims=True)

    @pandas_udf("array<double>")
    def compute_sort_keys(positions: pd.Series) -> pd.Series:
        margins = np.stack(positions) @ planes - medians
        signatures = (margins > 0) @ 2.0 ** np.arange(_PLANES_PER_PROJECTION)
        return pd.Series(list((signatures + np.arctan(margins[..., 0]) / np.pi).T))

    projected = points.select(
        "*", posexplode(compute_sort_keys("position")).alias("view", "at")
    )
    ordered = projected.repartitionByRange("view", "at", "id").sortWithinPartitions(
        "view", "at", "id"
    )
    group_id_expr = f"monotonically_increasing_id() div {size} AS run"
    return _build_candidate_groups(
        ordered.selectExpr("*", "true AS fresh", group_id_expr), "view", "run"
    )


def _build_neighbourhoods(
    points: DataFrame, links: DataFrame, max_neighbours: int
) -> DataFrame:
    """Group each point's neighbours with a sample of its reverse neighbours, new links first."""
    sample_window = Window.partitionBy("neighbour").orderBy(
        desc("fresh"), xxhash64("id", "neighbour")
    )
    reverse_links = links.withColumn("place", row_number().over(sample_window)).where(
        col("place") <= max_neighbours
    )
    members = links.selectExpr("id AS hub", "neighbour AS id", "fresh")
    members = members.union(reverse_links.select("neighbour", "id", "fresh")).groupBy(
        "hub", "id"
    )
    return _build_candidate_groups(
        members.agg(F.max("fresh").alias("fresh")).join(points, "id"), "hub"
    )


def _compute_exact_kth_distances(
    points: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int
) -> dict[int, float]:
    """Return the exact distance to the ``k``-th nearest neighbour of each query point, by id."""

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, columns, distances = _find_nearest_targets(
                queries, np.stack(batch["position"]), k, 0
            )
            yield pd.DataFrame(
                {0: ids[rows], 1: batch["id"].to_numpy()[columns], 2: distances}
            )

    links = (
        points.select("id", "position")
        .mapInPandas(search_batches, _LINK_SCHEMA)
        .where("id != neighbour")
    )
    return dict(_keep_k_nearest(links, k, "id").groupBy("id").max("distance").collect())


def _estimate_recall(
    links: DataFrame, kth_distances: dict[int, float], k: int
) -> float:
    sample_links = links.where(
        f"place <= {k} AND id IN ({', '.join(map(str, kth_distances))})"
    ).collect()
    return float(
        np.mean(
            [
                link.distance <= kth_distances[link.id] + ZERO_TOLERANCE
                for link in sample_links
            ]
        )
    )


def approximate_neighbours(
    points: DataFrame,
    k: int,
    recall: float = 0.93,
    points_per_cell: int = 4 * POINTS_PER_CELL,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per ``entity`` in high dimensions, without pools.

    Each point keeps a fixed multiple of ``k`` candidates, initialized from random projections. Each
    iteration then compares only a point's new neighbours with its other neighbours, so iterations
    get progressively cheaper and the cost per point is independent of the number of points. If
    progress stalls, new projections supply more candidates. Iteration stops once the recall on a
    sample of a few hundred points reaches ``recall``; the default allows for sampling error around
    a 90% target. The returned distances are exact.
    """

    def run_nn_descent(
        vectors: DataFrame, num_points: int, links: DataFrame
    ) -> DataFrame:
        sample_rows = vectors.where(
            pmod(xxhash64("position"), lit(num_points)) < RECALL_SAMPLE_SIZE
        ).collect()
        ids, sample = map(np.array, zip(*sample_rows))
        kth_distances = _compute_exact_kth_distances(vectors, ids, sample, k)
        rng = np.random.default_rng(0)
        max_neighbours = _KEPT_PER_WANTED * k
        effective_k = min(k, num_points - 1)
        previous_recall = 0.0
        groups = _group_by_random_projections(
            vectors.withColumn("bound", lit(_DISTANCE_SENTINEL)),
            sample,
            points_per_cell,
            rng,
        )
        while True:
            links = _merge_nearest_links(
                links, _measure_groups(groups, 2 * k), max_neighbours
            )
            current_recall = _estimate_recall(links, kth_distances, k)
            if (
                current_recall >= recall
                and links.where(col("place") == effective_k).count() == num_points
            ):
                return links
            bounds = links.where(col("place") == max_neighbours).selectExpr(
                "id", "distance AS bound"
            )
            bounded = pinned(
                vectors.join(bounds, "id", "left").fillna(_DISTANCE_SENTINEL, ["bound"])
            )
            groups = _build_neighbourhoods(bounded, links, max_neighbours)
            if current_recall - previous_recall < _STALLED:
                groups = groups.union(
                    _group_by_random_projections(bounded, sample, points_per_cell, rng)
                )
            previous_recall = current_recall

    def search(retained: DataFrame, num_points: int) -> DataFrame:
        retained = pinned(retained.withColumn("id", monotonically_increasing_id()))
        links = retained.selectExpr(
            "id", "id AS neighbour", "0D AS distance", "0 AS place"
        ).limit(0)
        if num_points > 1:
            links = run_nn_descent(retained.select("id", "position"), num_points, links)
        entity_names = retained.select("id", "pool", "entity")
        neighbour_names = retained.selectExpr("id AS other", "entity AS neighbour")
        top_k = links.where(col("place") <= k).withColumnRenamed("neighbour", "other")
        return top_k.join(entity_names, "id").join(neighbour_names, "other")

    return _search_deduplicated_positions(
        points.withColumn("pool", lit(0)), k, search
    ).drop("pool")

"""K-means from given centres, for fits that must be reproducible or continue an earlier one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonvar.functions.numbers import ZERO_TOLERANCE, for_ranking
from seasonvar.operators.clustering import (
    ClusterModel,
    KMeansSettings,
    fit_clusters,
    repartition_for_training,
)
from seasonvar.operators.ranking import get_rows_at_positions
from seasonvar.operators.statistics import DEVIATION_COLUMNS, TOWN_MONTH_KEYS
from seasonvar.workspace import persisted

# The share of the cost that a step of a continued fit has to save to be worth taking.
MIN_RELATIVE_IMPROVEMENT = 0.01


def init_evenly_spaced_centres(
    points: DataFrame,
    k: int,
    features: Sequence[str] = DEVIATION_COLUMNS,
    keys: Sequence[str] = TOWN_MONTH_KEYS,
) -> ClusterModel:
    """Start at the middle point of each of ``k`` equal slices of the points.

    Points are ordered by their first feature and then by key, so no chance is involved.
    """
    chosen = get_rows_at_positions(
        points,
        order=[for_ranking(features[0]), *keys],
        positions=lambda count: [
            (2 * index + 1) * count // (2 * k) for index in range(k)
        ],
    )
    centres = tuple(tuple(row[name] for name in features) for row in chosen)
    return ClusterModel(tuple(features), centres)


class _AssignmentStats(NamedTuple):
    """What labelling the points with their nearest ``centres`` shows, per centre."""

    centres: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    losses: np.ndarray  # what the cost would rise by without the centre
    farthest: np.ndarray


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> _AssignmentStats:
    """One pass over the points, in which each partition returns one small row.

    NumPy does the labelling because an expression over the centres would have to be planned and
    compiled again for every pass.
    """
    k, dimensions = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, 3 + dimensions))
        reach = np.zeros(k)
        farthest = centres.copy()
        for batch in batches:
            axes = [column.to_numpy() for column in batch.columns]
            squared = sum(
                (axis[:, None] - along) ** 2 for axis, along in zip(axes, centres.T)
            )
            least, second = np.sort(squared, axis=1)[:, [0, min(1, k - 1)]].T
            labels = (squared <= least[:, None] + ZERO_TOLERANCE).argmax(axis=1)
            weights = (None, least, second - least, *axes)
            totals += np.transpose([np.bincount(labels, own, k) for own in weights])
            np.maximum.at(reach, labels, least)
            outermost = np.flatnonzero(least == reach[labels])
            farthest[labels[outermost]] = np.transpose(axes)[outermost]
        yield pa.record_batch(
            {"found": [np.column_stack([reach, farthest, totals]).ravel()]}
        )

    rows = points.mapInArrow(add_up, "found array<double>").collect()
    reach, farthest, totals = np.split(
        np.reshape([row.found for row in rows], (len(rows), k, -1)),
        [1, 1 + dimensions],
        axis=2,
    )
    sizes, costs, losses, sums = np.hsplit(totals.sum(axis=0), [1, 2, 3])
    means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
    outermost = farthest[reach[..., 0].argmax(axis=0), np.arange(k)]
    return _AssignmentStats(centres, means, costs[:, 0], losses[:, 0], outermost)


def run_lloyd_iterations(
    points: DataFrame,
    start: ClusterModel,
    max_labellings: int = 100,
    keys: Sequence[str] = TOWN_MONTH_KEYS,
) -> ClusterModel:
    """Label cached or pinned points and move each centre to their mean, until no label changes.

    Returns the centres of the last labelling. A centre without points stays where it is, and labels
    keep their numbers. The sums are taken in an order that the keys fix, so the same labels give
    exactly the same means, whatever the cluster or the input's layout.
    """
    count = points.count()
    if count == 0:
        return start
    centres = np.array(start.centres)
    arranged = repartition_for_training(points, keys, count).select(*start.features)
    with persisted(arranged, "MEMORY_AND_DISK_DESER"):
        for _ in range(max_labellings - 1):
            means = _assign_clusters(arranged, centres).means
            if np.array_equal(means, centres):
                break
            centres = means
    return replace(start, centres=tuple(map(tuple, centres.tolist())))


def _has_sufficient_improvement(
    before: _AssignmentStats, after: _AssignmentStats
) -> bool:
    return after.costs.sum() < (1 - MIN_RELATIVE_IMPROVEMENT) * before.costs.sum()


def _iterate_until_converged(
    points: DataFrame, centres: np.ndarray, max_labellings: int
) -> _AssignmentStats:
    """Move the centres to their points' means for as long as that pays."""
    latest = _assign_clusters(points, centres)
    for _ in range(max_labellings - 1):
        before = latest
        latest = _assign_clusters(points, latest.means)
        if not _has_sufficient_improvement(before, latest):
            break
    return latest


def fit_with_warm_start(
    points: DataFrame,
    previous: ClusterModel,
    settings: KMeansSettings,
    keys: Sequence[str] = TOWN_MONTH_KEYS,
) -> ClusterModel:
    """Move the centres of an earlier fit to cached or pinned points, keeping the clusters' numbers.

    Only while there are fewer than ``k`` centres is the fit a fresh one. Moved centres can get
    stuck where outliers used to be, so the least useful one is then sent to the farthest point of
    the costliest cluster, for as long as that lowers the cost.
    """
    if len(previous.centres) < settings.k:
        return fit_clusters(points, settings, previous.features, keys).numbered_like(
            previous
        )
    count = points.count()
    if count == 0:
        return previous
    arranged = repartition_for_training(points, keys, count).select(*previous.features)
    with persisted(arranged, "MEMORY_AND_DISK_DESER"):
        best = _iterate_until_converged(
            arranged, np.array(previous.centres), settings.max_iterations
        )
        for _ in range(settings.k - 1):
            costliest = best.costs.argmax()
            spare = next(
                label for label in np.argsort(best.losses) if label != costliest
            )
            centres = best.means.copy()
            centres[spare] = best.farthest[costliest]
            trial = _iterate_until_converged(arranged, centres, settings.max_iterations)
            if not _has_sufficient_improvement(best, trial):
                break
            best = trial
    moved = replace(previous, centres=tuple(map(tuple, best.means.tolist())))
    return moved.numbered_like(previous)

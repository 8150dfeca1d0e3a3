from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from seasonvar.operators import neighbours
from seasonvar.operators.neighbours import approximate_neighbours, nearest_neighbours
from seasonvar.plans.variability import approx_similar_towns
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, load_year_profiles

K = 5


def create_positions_df(spark, positions_by_pool: dict[int, np.ndarray]):
    rows = [
        (pool, f"p{index:05d}", position.tolist())
        for pool, positions in positions_by_pool.items()
        for index, position in enumerate(positions)
    ]
    return spark.createDataFrame(
        rows, "pool int, entity string, position array<double>"
    )


def brute_force_neighbours(positions_by_pool: dict[int, np.ndarray]) -> list[tuple]:
    rows = []
    for pool, positions in positions_by_pool.items():
        for index, position in enumerate(positions):
            distances = np.linalg.norm(positions - position, axis=1).round(6)
            nearest_indices = [
                j for j in np.argsort(distances, kind="stable") if j != index
            ][:K]
            rows += [
                (
                    pool,
                    f"p{index:05d}",
                    rank,
                    f"p{neighbour:05d}",
                    float(distances[neighbour]),
                )
                for rank, neighbour in enumerate(nearest_indices, 1)
            ]
    return rows


def assert_high_recall(rows, positions: dict[str, np.ndarray]) -> None:
    all_positions = np.array(list(positions.values()))
    k = min(K, len(positions) - 1)
    kth_distances = {
        n: np.sort(np.linalg.norm(all_positions - p, axis=1))[k]
        for n, p in positions.items()
    }
    assert Counter(row.entity for row in rows) == dict.fromkeys(positions, k)
    assert len({(row.entity, row.neighbour) for row in rows}) == len(rows)
    for row in rows:
        assert row.neighbour != row.entity
        true_distance = np.linalg.norm(positions[row.entity] - positions[row.neighbour])
        assert row.distance == pytest.approx(true_distance, abs=1e-9)
    assert (
        np.mean([row.distance <= kth_distances[row.entity] + 1e-9 for row in rows])
        >= 0.9
    )


@pytest.mark.parametrize("points_per_cell", [4, 96])
def test_exact_search_matches_brute_force(spark, monkeypatch, points_per_cell):
    monkeypatch.setattr(neighbours, "POINTS_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    duplicates = np.zeros((400, 3))
    near_duplicates = 5 + rng.normal(size=(60, 3)) * 1e-13
    positions_by_pool = {
        1: np.abs(rng.standard_cauchy(size=(900, 3))),
        2: rng.permutation(
            np.vstack(
                [duplicates, near_duplicates, rng.random((500, 3)), [[1e9, 0, 0]]]
            )
        ),
        3: rng.integers(0, 7, size=(700, 3)).astype(float),
        4: rng.random((4, 3)),
        5: rng.random((1, 3)),
    }
    result_df = nearest_neighbours(
        create_positions_df(spark, positions_by_pool), K, points_per_cell
    )
    assert_same_rows(result_df, brute_force_neighbours(positions_by_pool))


@pytest.mark.parametrize("count", [2, 30, 3000])
def test_approximate_search_has_high_recall(spark, count):
    rng = np.random.default_rng(2)
    positions = rng.normal(size=(count, 36)) * rng.uniform(0.5, 2, size=(count, 1))
    positions[rng.random(positions.shape) < 0.005] += 250
    positions[: count // 3] = positions[0]
    points_df = create_positions_df(spark, {0: positions}).drop("pool")
    rows = approximate_neighbours(points_df, K, points_per_cell=24).collect()
    assert_high_recall(rows, {f"p{index:05d}": p for index, p in enumerate(positions)})


def test_similar_towns_have_high_recall_on_year_profiles(spark, folder):
    result_df = approx_similar_towns(spark, folder)
    assert result_df.dtypes == [
        ("entity", "string"),
        ("neighbour", "string"),
        ("distance", "double"),
    ]
    assert_high_recall(result_df.collect(), load_year_profiles(folder))


def test_similar_towns_have_high_recall_across_many_cells(spark, tmp_path):
    rng, towns = np.random.default_rng(3), range(2500)
    # Synthetic towns with purely random monthly readings, the worst case for the search.
    observations = [
        (
            "s",
            f"{year}-{month}",
            f"town {town}",
            "1",
            str(rng.integers(250, 320)),
            *[None] * 8,
        )
        for town in towns
        for month in range(1, 13)
        for year in (2015, 2016)
    ]
    write_table(tmp_path, "weather_obs", observations)
    write_table(tmp_path, "census_towns", [("1", "x", "01", "1000", None, None, None)])
    temperatures = np.array([int(obs[4]) for obs in observations]).reshape(
        len(towns), 12, 2
    )
    profiles = temperatures.std(axis=2, ddof=1).repeat(3, axis=1)
    rows = approx_similar_towns(spark, str(tmp_path)).collect()
    assert_high_recall(rows, {f"town {town}": profiles[town] for town in towns})


@pytest.mark.parametrize(
    "search, step, sides, dimensions",
    [
        (nearest_neighbours, "_measure_meetings", ("visitors", "entity"), 3),
        (approximate_neighbours, "_measure_groups", ("id", "id"), 12),
        (approximate_neighbours, "_measure_groups", ("id", "id"), 36),
    ],
)
def test_candidate_pairs_scale_near_linearly(
    spark, monkeypatch, search, step, sides, dimensions
):
    original_step = getattr(neighbours, step)
    pair_counts = Counter()

    def step_spy(blocks_df, *args):
        pair_counts[num_points] += blocks_df.agg(
            F.sum(size(sides[0]) * size(sides[1]))
        ).first()[0]
        return original_step(blocks_df, *args)

    monkeypatch.setattr(neighbours, step, step_spy)
    for num_points in 3000, 12_000:
        positions = np.abs(
            np.random.default_rng(4).normal(size=(num_points, dimensions))
        )
        result_df = search(create_positions_df(spark, {0: positions}), K)
    assert pair_counts[12_000] <= 6 * pair_counts[3000]
    kth_distances = [
        np.sort(np.linalg.norm(positions - p, axis=1))[K] for p in positions[:500]
    ]
    rows = result_df.filter("entity < 'p00500'").collect()
    assert (
        np.mean(
            [row.distance <= kth_distances[int(row.entity[1:])] + 1e-6 for row in rows]
        )
        >= 0.9
    )


def test_approximate_search_recovers_from_stalled_convergence(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_KEPT_PER_WANTED", 1)
    monkeypatch.setattr(neighbours, "_STALLED", 0.2)
    positions = np.random.default_rng(5).normal(size=(600, 36))
    rows = approximate_neighbours(
        create_positions_df(spark, {0: positions}), K, points_per_cell=16
    ).collect()
    assert_high_recall(rows, {f"p{index:05d}": p for index, p in enumerate(positions)})


def test_empty_input_returns_no_neighbours(spark, empty_folder):
    assert approx_similar_towns(spark, empty_folder).collect() == []

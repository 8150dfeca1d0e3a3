from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from seasonvar.operators import clustering
from seasonvar.operators.clustering import (
    ClusterModel,
    KMeansSettings,
    EmptyTrainingSetError,
    fit_clusters,
)
from seasonvar.operators.diagnostics import standardize_columns
from seasonvar.operators.lloyd import (
    fit_with_warm_start,
    init_evenly_spaced_centres,
    run_lloyd_iterations,
)
from seasonvar.operators.statistics import DEVIATION_COLUMNS
from seasonvar.plans import clusters, core, steps, streams
from tests.helpers import assert_same_rows, get_physical_plan, query, load_year_profiles
from tests.kmeans import (
    assert_good_clusters,
    find_best_cost,
    lloyd,
    assign_nearest_centres,
    reference_silhouette,
    squared_distances,
)

POINTS_SCHEMA = (
    "entity string, month int, std_avg double, std_min double, std_max double"
)


def query_points(folder: str) -> list[tuple]:
    return query(
        folder, "SELECT * FROM points ORDER BY round(std_avg, 6), entity, month"
    )


def extract_coordinates(rows, columns=DEVIATION_COLUMNS) -> np.ndarray:
    return np.array([[row[column] for column in columns] for row in rows])


def extract_cluster_labels(rows) -> np.ndarray:
    return np.array([row.prediction for row in rows])


def create_points_df(spark, coordinates):
    rows = [
        (f"p{index}", 1, *map(float, point)) for index, point in enumerate(coordinates)
    ]
    return spark.createDataFrame(rows, POINTS_SCHEMA)


@pytest.mark.parametrize(
    "analysis",
    [core.town_month_clusters, steps.labelled_points, streams.stream_cluster_refit],
)
def test_town_month_clustering_quality(spark, folder, analysis):
    result_df = analysis(spark, folder)
    rows = result_df.collect()
    assert (
        result_df.schema.simpleString()
        == spark.createDataFrame(
            [], f"{POINTS_SCHEMA}, prediction int"
        ).schema.simpleString()
    )
    assert_same_rows([row[:5] for row in rows], query_points(folder))
    assert_good_clusters(extract_coordinates(rows), extract_cluster_labels(rows))


@pytest.mark.parametrize(
    "analysis", [core.town_month_clusters_csv, core.convert_then_cluster]
)
def test_csv_export_clustering_quality(spark, folder, analysis):
    rows = analysis(spark, folder).collect()
    expected = query(
        folder,
        """SELECT entity, month, stddev_samp(mean) AS std_avg, stddev_samp(low), stddev_samp(high)
           FROM (
               SELECT entity, year(day), month(day) AS month, avg(reading) AS mean,
                      min(reading) AS low, max(reading) AS high
               FROM (SELECT communes__name_ AS entity, written_day(obs_date) AS day,
                            whole_number(temperature) AS reading
                     FROM weather_export w JOIN census_export c
                         ON whole_number(w.communes__code_) = whole_number(c.codgeo)
                     WHERE entity IS NOT NULL AND whole_number(c.population) >= 1000)
               GROUP BY ALL)
           GROUP BY ALL HAVING std_avg IS NOT NULL""",
    )
    assert_same_rows([row[:5] for row in rows], expected)
    assert_good_clusters(extract_coordinates(rows), extract_cluster_labels(rows))


def assert_valid_clustering(rows, points: np.ndarray, k: int) -> None:
    rows = sorted(rows, key=lambda row: row.prediction)
    centres = extract_coordinates(rows, clusters.CENTRE_COLUMNS)
    assert [row.prediction for row in rows] == list(range(k))
    assert centres.tolist() == sorted(centres.tolist())
    labels = assign_nearest_centres(points, centres)
    costs = squared_distances(points, centres).min(axis=1)
    assert [row.town_months for row in rows] == np.bincount(
        labels, minlength=k
    ).tolist()
    assert [row.cost for row in rows] == pytest.approx(
        np.bincount(labels, costs, k), abs=1e-6
    )
    assert costs.sum() <= 2 * find_best_cost(points, k)
    for label in set(labels):
        centre_shift = np.linalg.norm(
            points[labels == label].mean(axis=0) - centres[label]
        )
        assert centre_shift <= 0.05 * np.sqrt(costs.mean())


def test_cluster_centres_are_valid_and_saved(spark, folder, tmp_path):
    rows = clusters.cluster_centres(
        spark, folder, model_path=f"{tmp_path}/model"
    ).collect()
    assert_valid_clustering(
        rows, np.array([point[2:] for point in query_points(folder)]), 10
    )
    saved_model = ClusterModel.load(spark, f"{tmp_path}/model")
    assert saved_model == ClusterModel(
        DEVIATION_COLUMNS, tuple(row[1:4] for row in sorted(rows))
    )
    assert_same_rows(steps.fitted_centres(spark, folder), [row[:4] for row in rows])


def test_sweep_returns_valid_clustering_for_each_k(spark, folder):
    rows = clusters.cluster_count_sweep(spark, folder).collect()
    points = np.array([point[2:] for point in query_points(folder)])
    assert Counter(row.k for row in rows) == {k: k for k in clusters.CLUSTER_COUNTS}
    for k in clusters.CLUSTER_COUNTS:
        assert_valid_clustering([row for row in rows if row.k == k], points, k)


def test_silhouette_scores_match_pairwise_reference(spark, folder):
    points = np.array([point[2:] for point in query_points(folder)])
    distance_matrix = squared_distances(points, points)
    sweep_rows = clusters.cluster_count_sweep(spark, folder).collect()
    expected = []
    for k in clusters.CLUSTER_COUNTS:
        labels = assign_nearest_centres(
            points,
            extract_coordinates(
                [r for r in sweep_rows if r.k == k], clusters.CENTRE_COLUMNS
            ),
        )
        expected.append((k, reference_silhouette(distance_matrix, labels)))
    scores = clusters.cluster_count_silhouettes(spark, folder).collect()
    assert np.array(scores) == pytest.approx(np.array(expected), abs=1e-6)


def test_silhouette_is_null_for_empty_input(spark, empty_folder):
    scores_df = clusters.cluster_count_silhouettes(spark, empty_folder)
    assert_same_rows(scores_df, [(k, None) for k in clusters.CLUSTER_COUNTS])


def test_fixed_initial_centres_match_reference_lloyd(spark, folder):
    points = query_points(folder)
    coordinates = np.array([point[2:] for point in points])
    initial_centres = coordinates[[(2 * j + 1) * len(points) // 20 for j in range(10)]]
    expected = [
        (*point, int(label))
        for point, label in zip(points, lloyd(coordinates, initial_centres))
    ]
    assert_same_rows(clusters.clusters_from_fixed_start(spark, folder), expected)


@pytest.mark.parametrize(
    "count, labellings", [(3, 100), (400, 1), (400, 2), (400, 100)]
)
def test_lloyd_stopping_condition_matches_reference(
    spark, monkeypatch, count, labellings
):
    monkeypatch.setattr(clustering, "POINTS_PER_PARTITION", 150)
    coordinates = np.random.default_rng(5).integers(0, 6, size=(count, 3)).astype(float)
    points_df = create_points_df(spark, coordinates)
    initial_model = init_evenly_spaced_centres(points_df, 10)
    labelled_df = run_lloyd_iterations(points_df, initial_model, labellings).assign(
        points_df
    )
    actual = dict(labelled_df.select("entity", "prediction").collect())
    expected = lloyd(coordinates, np.array(initial_model.centres), labellings)
    assert actual == {f"p{index}": label for index, label in enumerate(expected)}


@pytest.mark.parametrize(
    "previous, expected",
    [
        pytest.param([21, 1, 9], [20, 0, 10], id="moved"),
        pytest.param([900, 15, 1], [20, 10, 0], id="stuck at a vanished outlier"),
        pytest.param([19], [20, 0, 10], id="too few centres"),
        pytest.param([], [0, 10, 20], id="first fit"),
    ],
)
def test_warm_start_preserves_cluster_ids(spark, previous, expected):
    points_df = create_points_df(
        spark, [(x + dx, 0, 0) for x in (0, 10, 20) for dx in (-1, 0, 1)]
    )
    previous_model = ClusterModel(
        DEVIATION_COLUMNS, tuple((float(x), 0.0, 0.0) for x in previous)
    )
    model = fit_with_warm_start(points_df, previous_model, KMeansSettings(k=3))
    assert [centre[0] for centre in model.centres] == pytest.approx(expected)


def test_warm_start_reuses_previous_centres_without_full_refit(spark, monkeypatch):
    monkeypatch.setattr("seasonvar.operators.lloyd.fit_clusters", None)
    corners_df = create_points_df(spark, [(x, y, 0) for x in (0, 10) for y in (0, 10)])
    # Both splits of the square have the same cost, so only the initial centres break the tie.
    for initial_centres in [((1, 5, 0), (9, 5, 0)), ((5, 9, 0), (5, 1, 0))]:
        previous_model = ClusterModel(
            DEVIATION_COLUMNS,
            tuple(tuple(map(float, centre)) for centre in initial_centres),
        )
        expected = [
            tuple({1: 0, 9: 10}.get(value, value) for value in centre)
            for centre in initial_centres
        ]
        assert (
            list(
                fit_with_warm_start(
                    corners_df, previous_model, KMeansSettings(k=2)
                ).centres
            )
            == expected
        )


def test_standardized_feature_clustering_quality(spark, folder):
    points = query_points(folder)
    coordinates = np.array([point[2:] for point in points])
    z_scores = (coordinates - coordinates.mean(axis=0)) / coordinates.std(
        axis=0, ddof=1
    )
    rows = clusters.standardized_clusters(spark, folder).collect()
    expected = [
        (*point[:2], *z_score) for point, z_score in zip(points, z_scores.tolist())
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert_good_clusters(
        extract_coordinates(rows, clusters.Z_SCORE_COLUMNS),
        extract_cluster_labels(rows),
    )


def test_constant_feature_has_zero_z_score(spark):
    points_df = create_points_df(spark, [(1, 7, 7), (3, 7, 7 + 1e-12)])
    z_scores_df = standardize_columns(
        points_df, dict(zip(DEVIATION_COLUMNS, "xyz"))
    ).select(*"xyz")
    assert_same_rows(z_scores_df, [(-(0.5**0.5), 0.0, 0.0), (0.5**0.5, 0.0, 0.0)])


def test_town_profile_clustering_quality(spark, folder):
    profiles = load_year_profiles(folder)
    rows = clusters.whole_town_clusters(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(n, p[::3].mean()) for n, p in profiles.items()]
    )
    assert_good_clusters(
        np.array([profiles[row.entity] for row in rows]), extract_cluster_labels(rows)
    )


def test_saved_model_scores_later_years(spark, folder, tmp_path):
    rows = clusters.saved_model_scoring(
        spark, folder, model_path=f"{tmp_path}/model"
    ).collect()
    expected = query(
        folder,
        """SELECT if(year <= 2016, 'early', 'late'), entity, month, stddev_samp(avg_reading),
                  stddev_samp(min_reading), stddev_samp(max_reading)
           FROM means GROUP BY ALL HAVING count(*) > 1""",
    )
    assert_same_rows([row[:6] for row in rows], expected)
    early_rows = [row for row in rows if row.period == "early"]
    assert_good_clusters(
        extract_coordinates(early_rows), extract_cluster_labels(early_rows)
    )
    centres = np.array(ClusterModel.load(spark, f"{tmp_path}/model").centres)
    assert (
        assign_nearest_centres(extract_coordinates(rows), centres)
        == extract_cluster_labels(rows)
    ).all()

    labels = {row[:3]: row.prediction for row in rows}
    town_months = {row[1:3] for row in rows}
    transition_counts = Counter(
        (labels.get(("early", *t)), labels.get(("late", *t))) for t in town_months
    )
    transitions_df = clusters.cluster_transitions(spark, folder)
    assert_same_rows(
        transitions_df,
        [(*transition, count) for transition, count in transition_counts.items()],
    )


def test_flags_outliers_by_distance_from_cluster_mean(spark, folder):
    rows = clusters.cluster_outliers(spark, folder).collect()
    coordinates = extract_coordinates(rows)
    labels = extract_cluster_labels(rows)
    assert_same_rows([row[:5] for row in rows], query_points(folder))
    assert_good_clusters(coordinates, labels)
    means = np.array([coordinates[labels == label].mean(axis=0) for label in labels])
    distances = np.linalg.norm(coordinates - means, axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    threshold = 3 * np.sqrt((distances**2).mean()) + 1e-9
    assert [row.is_outlier for row in rows] == (distances > threshold).tolist()


def test_overlap_is_jaccard_similarity_to_first_seed(spark, folder):
    rows = clusters.cluster_stability(spark, folder).collect()
    coordinates_by_key = {point[:2]: point[2:] for point in query_points(folder)}
    labels_by_seed = {
        s: {row[1:3]: row.prediction for row in rows if row.seed == s}
        for s in clusters.SEEDS
    }
    assert len(rows) == len(coordinates_by_key) * len(clusters.SEEDS)
    for labels in labels_by_seed.values():
        coordinates = np.array([coordinates_by_key[key] for key in labels])
        assert_good_clusters(coordinates, np.array(list(labels.values())))

    def get_cluster_members(seed, key):
        return {
            other
            for other, label in labels_by_seed[seed].items()
            if label == labels_by_seed[seed][key]
        }

    for row in rows[::7]:
        members = get_cluster_members(row.seed, row[1:3])
        baseline = get_cluster_members(1, row[1:3])
        assert row.overlap == pytest.approx(
            len(members & baseline) / len(members | baseline)
        )


def test_fit_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(clustering, "POINTS_PER_PARTITION", 200)
    points_df = create_points_df(spark, np.random.default_rng(6).random((500, 3)))
    expected, actual = (
        fit_clusters(df).centres
        for df in (points_df.coalesce(1), points_df.repartition(7))
    )
    assert np.allclose(expected, actual, rtol=0, atol=1e-12)


@pytest.mark.parametrize("values, centres", [([4], [4]), ([2, 9, 1, 2], [1, 2, 9])])
def test_centre_count_is_capped_by_distinct_points(spark, values, centres):
    model = fit_clusters(create_points_df(spark, [(value, 1, 1) for value in values]))
    assert [centre[0] for centre in model.centres] == centres


@pytest.mark.parametrize(
    "analysis",
    [
        clusters.cluster_centres,
        clusters.cluster_count_sweep,
        clusters.clusters_from_fixed_start,
        clusters.standardized_clusters,
        clusters.whole_town_clusters,
        clusters.cluster_outliers,
        clusters.cluster_stability,
        streams.stream_cluster_refit,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, analysis):
    assert analysis(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "analysis",
    [
        core.town_month_clusters,
        core.town_month_clusters_csv,
        core.convert_then_cluster,
        clusters.saved_model_scoring,
    ],
)
def test_empty_input_fails_jobs_that_must_write_output(spark, empty_folder, analysis):
    with pytest.raises(EmptyTrainingSetError, match="at least two years"):
        analysis(spark, empty_folder)


@pytest.mark.parametrize("dimensions", [3, 36])
def test_cluster_assignment_uses_whole_stage_codegen(spark, configure, dimensions):
    configure("spark.sql.codegen.fallback", "false")
    rng = np.random.default_rng(5)
    columns = [f"axis.{i}" for i in range(dimensions)]
    centres = rng.normal(size=(10, dimensions))
    points = rng.normal(size=(200, dimensions))
    centres[7], centres[0, 0] = centres[2], -1e-7
    rows = [*points.tolist(), [None] * dimensions]
    df = spark.createDataFrame(
        rows, ", ".join(f"`{column}` double" for column in columns)
    )
    labelled_df = ClusterModel(tuple(columns), tuple(map(tuple, centres))).assign(df)
    assert extract_cluster_labels(labelled_df.collect()).tolist() == [
        *assign_nearest_centres(points, centres),
        -1,
    ]
    assert all("*(1)" in line for line in get_physical_plan(labelled_df).splitlines())
    assert set(
        extract_cluster_labels(ClusterModel(tuple(columns), ()).assign(df).collect())
    ) == {-1}

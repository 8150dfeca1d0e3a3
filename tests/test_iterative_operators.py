from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr

from seasonvar.operators import components
from seasonvar.operators.batches import split_into_batches
from seasonvar.operators.clipping import compute_clipped_range
from seasonvar.operators.components import build_identity_groups
from seasonvar.operators.ranking import get_rows_at_positions
from tests.helpers import assert_same_rows


def clip_values(values: list[int]) -> list[int]:
    while len(values) > 1:
        mean, stddev = statistics.fmean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev + 1e-9]
        if len(inliers) == len(values):
            break
        values = inliers
    return values


@pytest.mark.parametrize("max_bins", [2048, 30])
def test_sigma_clipping_matches_reference_implementation(spark, max_bins):
    rng = random.Random(3)
    groups = {
        "lone": [5],
        "constant": [280] * 40,
        "on the limit": [0] * 17 + [-1, 1],
        "many passes": [280, 281] * 60 + [280 + 4**power for power in range(1, 8)],
        "extremes": [2**31 - 1, -(2**31)] + [rng.randint(270, 290) for _ in range(200)],
        "wide": [round(rng.gauss(0, 50)) for _ in range(400)] + [999, -5000],
    }
    rows = [
        (name, *bin_)
        for name, values in groups.items()
        for bin_ in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(
        rows, "pool string, reading int, weight bigint"
    )
    inliers = {name: clip_values(values) for name, values in groups.items()}
    expected = [(name, min(values), max(values)) for name, values in inliers.items()]
    assert_same_rows(compute_clipped_range(histogram_df, ["pool"], max_bins), expected)


def test_connected_components_converge_quickly_on_long_chain_and_hot_key(
    spark, monkeypatch
):
    iterations = []
    small_star = components._small_star
    monkeypatch.setattr(
        components, "_small_star", lambda e: iterations.append(1) or small_star(e)
    )
    chain = random.Random(4).sample(range(1000, 9000), 300)
    edges = [
        (f"link {i}", code)
        for i, pair in enumerate(zip(chain, chain[1:]))
        for code in pair
    ]
    edges += [("busy", code) for code in range(200)] + [("alone", -1), ("renamed", -1)]
    expected = [(code, min(chain), 300, 299) for code in chain]
    expected += [(code, 0, 200, 1) for code in range(200)] + [(-1, -1, 1, 2)]
    groups_df = build_identity_groups(
        spark.createDataFrame(edges, "entity string, code int")
    )
    assert_same_rows(groups_df, expected)
    assert len(iterations) <= 9


def test_gets_rows_by_position_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(1000, numPartitions=7).selectExpr("id * 37 % 1000 AS value")
    rows = get_rows_at_positions(
        df, [desc("value")], lambda count: [0, count // 2, count - 1, 0]
    )
    assert [row.value for row in rows] == [999, 499, 0, 999]
    assert get_rows_at_positions(df.limit(0), ["value"], lambda count: [0]) == []


@pytest.mark.parametrize("order", ["id", "0", "if(id < 50, null, id)"])
def test_batches_contain_every_row_exactly_once(spark, order):
    batches = split_into_batches(spark.range(90), expr(order), 3)
    assert sorted(row.id for batch in batches for row in batch.collect()) == list(
        range(90)
    )

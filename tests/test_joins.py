from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from seasonvar.operators import joins
from seasonvar.operators.census import aggregate_census_by_code, join_towns
from seasonvar.operators.joins import lookup_join, measure_size_bytes
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are identical and some keys are null."""
    return spark.range(6000, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 400 END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def lookup(spark):
    rows = [(key, f"v{key}") for key in range(0, 300)] + [
        (7, "again"),
        (None, "no key"),
    ]
    return spark.createDataFrame(rows, "key int, label string")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", ["small", "large"])
def test_lookup_join_matches_standard_join(facts, lookup, how, size, null_safe):
    right_df = lookup.withColumnRenamed("key", "other")
    expected_df = facts.join(
        right_df, expr("key <=> other" if null_safe else "key = other"), how
    )
    joined_df = lookup_join(facts, lookup, ["key"], how, size, null_safe)
    assert_same_rows(joined_df, expected_df.drop("other").collect())


def test_hot_key_is_distributed_across_partitions(configure, facts, lookup):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(facts, lookup, ["key"], size="large").filter("key = 7")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 6 and max(partition_sizes) < sum(partition_sizes) / 3


def test_size_hint_selects_join_strategy(facts, lookup):
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(facts, lookup, ["key"], size="small")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(facts, lookup, ["key"], size="large")
    )


def test_oversized_lookup_is_not_broadcast_despite_small_hint(
    monkeypatch, facts, lookup
):
    monkeypatch.setitem(joins.BROADCAST_BYTES, "small", measure_size_bytes(lookup) - 1)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(facts, lookup, ["key"], size="small")
    )


def test_lookup_is_not_broadcast_when_auto_broadcast_is_disabled(
    configure, facts, lookup
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" in get_physical_plan(lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize("how, busy_code", [("inner", "7"), ("left", "unreadable")])
def test_skewed_town_code_triggers_aqe_skew_join(spark, configure, how, busy_code):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    grouped_df = spark.range(9000, numPartitions=6).selectExpr(
        f"if(id % 10 > 0, '{busy_code}', string(id)) AS code",
        "string(xxhash64(id)) AS entity",
    )
    census_df = spark.range(9000).selectExpr("int(id) AS code", "1000 AS population")
    joined_df = join_towns(grouped_df, aggregate_census_by_code(census_df), how)
    assert len(joined_df.collect()) == 9000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_measured_size_includes_strings_and_arrays(spark):
    schema = "a string, b array<string>"
    small_df, large_df = (
        spark.createDataFrame([("x" * n, ["y" * n] * 2)], schema) for n in (0, 100)
    )
    assert measure_size_bytes(large_df) - measure_size_bytes(small_df) == 300
    assert measure_size_bytes(large_df.limit(0)) == 0


def test_measured_size_includes_nested_structs_and_maps(spark):
    schema = (
        "a struct<b: string, c: array<struct<d: string>>>, e map<string, array<long>>"
    )
    small_df, large_df = (
        spark.createDataFrame(
            [(("x" * n, [("y" * n,)]), {"z" * n: [1] * n}), (None, None)], schema
        )
        for n in (0, 100)
    )
    assert measure_size_bytes(large_df) - measure_size_bytes(small_df) == 300 + 800


def test_unknown_size_hint_is_rejected(facts, lookup):
    with pytest.raises(ValueError, match="Unknown size"):
        lookup_join(facts, lookup, ["key"], size="tiny")

"""Check that upserted tables reach the same state regardless of batching, replays and failures."""

from __future__ import annotations

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from seasonvar.jobs.census_store import CensusStore
from seasonvar.jobs.corrections import CorrectedStatistics, ReadingStore
from seasonvar.operators import joins
from seasonvar.operators.census import large_town_statistics
from seasonvar.plans.tables import Tables
from seasonvar.sources.keyed_table import DELETED_COLUMN, KeyedTable
from seasonvar.sources.layout import DELIVERY_SCHEMA, REPORT_COLUMNS
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    get_reference_rows,
)

ROW_SCHEMA = "key string, rank int, value int"
MONTHLY_ROW_SCHEMA = "key string, month int, value int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{tmp_path}/table",
        ROW_SCHEMA,
        ["key"],
        precedence=["rank"],
        max_folders=4,
    )


@pytest.fixture
def tables(spark, awkward_folder) -> Tables:
    return Tables(spark, awkward_folder)


def make_out_of_order_batches(df, id_column: str):
    """Split rows into batches by ID hash, ignoring arrival order, and replay the first batch."""
    return [
        df.filter(pmod(F.hash(id_column), lit(3)) == bucket) for bucket in (2, 0, 1, 2)
    ]


def test_upsert_keeps_highest_rank_and_breaks_ties_by_latest_write(spark, table):
    assert table.read().collect() == []
    table.upsert(
        spark.createDataFrame([("a", 2, 1), ("b", 1, 1), (None, None, 1)], ROW_SCHEMA)
    )
    table.upsert(
        spark.createDataFrame([("a", 1, 2), ("b", 1, 2), (None, 0, 2)], ROW_SCHEMA)
    )
    assert_same_rows(table.read(), [("a", 2, 1), ("b", 1, 2), (None, 0, 2)])
    assert_same_rows(table.read(version=1), [("a", 2, 1), ("b", 1, 1), (None, None, 1)])


def test_tombstone_survives_compaction_and_late_rows(spark, table):
    table.upsert(
        spark.createDataFrame([("gone", 5, 0)], ROW_SCHEMA).withColumn(
            DELETED_COLUMN, lit(True)
        )
    )
    for value in range(4):
        table.upsert(
            spark.createDataFrame([("gone", value, 0), ("kept", 0, value)], ROW_SCHEMA)
        )
    assert_same_rows(table.read(), [("kept", 0, 3)])
    assert len(table.superseded()) == 4


def test_uncommitted_write_is_not_visible(spark, table):
    table.upsert(spark.createDataFrame([("a", 1, 1)], ROW_SCHEMA))
    uncommitted_df = spark.read.parquet(f"{table.path}/0000000001-changes").withColumn(
        "rank", lit(9)
    )
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_df.write.options(**no_success_marker).parquet(
        f"{table.path}/0000000002-changes"
    )
    assert_same_rows(table.read(), [("a", 1, 1)])
    table.upsert(spark.createDataFrame([("a", 2, 2)], ROW_SCHEMA))
    assert_same_rows(table.read(), [("a", 2, 2)])
    assert_same_rows(table.changes(after=1), [("a", 2, 2)])


@pytest.fixture
def by_month(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark,
        str(tmp_path),
        MONTHLY_ROW_SCHEMA,
        ["key", "month"],
        max_folders=3,
        partition="month",
    )
    table.load(
        spark.createDataFrame(
            [(key, month, 0) for key in "ab" for month in (1, 2, 3)], MONTHLY_ROW_SCHEMA
        )
    )
    return table


def test_compaction_skips_unchanged_partitions(spark, by_month, tmp_path):
    unchanged_files = {
        path: path.read_bytes() for path in tmp_path.glob("*/month=[13]/*.parquet")
    }
    for path in unchanged_files:
        # Corrupt the other months' files so that reading them fails the test.
        path.write_bytes(b"not Parquet")
    by_month.upsert(spark.createDataFrame([("a", 2, 1)], MONTHLY_ROW_SCHEMA))
    by_month.upsert(spark.createDataFrame([("c", 4, 1)], MONTHLY_ROW_SCHEMA))
    written_partitions = sorted(
        month.name for month in tmp_path.glob("*4-snapshot/month=*")
    )
    assert len(unchanged_files) == 2 and written_partitions == ["month=2", "month=4"]
    compacted_rows = [("a", 2, 1), ("b", 2, 0), ("c", 4, 1)]
    assert_same_rows(by_month.read(partitions=[2, 4]), compacted_rows)

    for path, content in unchanged_files.items():
        path.write_bytes(content)
    assert_same_rows(
        by_month.read(),
        [*compacted_rows, *[(key, m, 0) for key in "ab" for m in (1, 3)]],
    )
    assert "Exchange" not in get_physical_plan(by_month.read())


def test_snapshot_listing_is_refreshed_only_for_uncached_or_far_fewer_partitions(
    by_month, monkeypatch
):
    original_parquet = DataFrameReader.parquet
    listed_partitions = []

    def parquet_spy(reader, *paths):
        listed_partitions.append([int(path.rpartition("=")[2]) for path in paths])
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    for months in [1, 2], [1, 2, 9], [1, 2, 3], [2, 3], [2]:
        expected = [(key, month, 0) for key in "ab" for month in months if month != 9]
        assert_same_rows(by_month.read(partitions=months), expected)
    assert listed_partitions == [[1, 2], [1, 2, 3], [2]]


def test_partitioned_table_matches_in_memory_model_across_compactions(spark, by_month):
    rng, state = random.Random(1), {
        (key, month): 0 for key in "ab" for month in (1, 2, 3)
    }
    expected_by_version = {}
    for value, months in enumerate([[1], [1], [2], [], [3, 4], [1], [2]], start=1):
        batch = {(rng.choice("abc"), month): rng.random() < 0.3 for month in months * 2}
        rows = [(*key, value, deleted) for key, deleted in batch.items()]
        by_month.upsert(
            spark.createDataFrame(
                rows, f"{MONTHLY_ROW_SCHEMA}, {DELETED_COLUMN} boolean"
            )
        )
        state = {
            key: n
            for key, n in (state | dict.fromkeys(batch, value)).items()
            if not batch.get(key)
        }
        expected_by_version[by_month.version()] = [
            (*key, n) for key, n in state.items()
        ]
        first_snapshot_needed = value < 6
        assert (
            any("01-snapshot" in path for path in by_month.superseded())
            != first_snapshot_needed
        )
    for version, rows in expected_by_version.items():
        assert_same_rows(by_month.read(version), rows)


def test_revision_merge_is_idempotent_and_order_independent(spark, tables, tmp_path):
    store = CensusStore(spark, str(tmp_path))
    for batch in make_out_of_order_batches(
        tables.read("census_revisions"), "revision_id"
    ):
        store.merge(batch)
    store.load(tables.read("census_towns"))
    assert_same_rows(store.read(), get_reference_rows(tables.folder, "census_upsert"))


@pytest.mark.parametrize("max_unfolded", [3, 16])
def test_delivery_merge_is_idempotent_and_order_independent(
    spark, tables, tmp_path, max_unfolded
):
    for batch in make_out_of_order_batches(tables.read("weather_feed"), "delivery_id"):
        store = ReadingStore(spark, str(tmp_path), max_unfolded)
        store.load(tables.read("weather_obs"))
        store.merge(batch)
    assert_same_rows(
        store.read().drop("period"),
        get_reference_rows(tables.folder, "observation_upsert"),
    )


def merge_deliveries(spark, store_dir, archive: list[tuple], deliveries: list[tuple]):
    """Return the readings after merging ``(delivery_id, withdrawn, *report)`` tuples into the archive."""
    store = ReadingStore(spark, str(store_dir))
    schema = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
    store.load(spark.createDataFrame(archive, schema))
    feed_rows = [
        (delivery_id, datetime(2021, 1, 1), *fields)
        for delivery_id, *fields in deliveries
    ]
    store.merge(spark.createDataFrame(feed_rows, DELIVERY_SCHEMA))
    return store.read().drop("period")


def test_read_shuffles_only_potentially_corrected_readings(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Synthetic readings for one archived month, plus inserts for a month not in the archive.
    archive = [("s1", f"2014-01-15T{n}", "Town", "1", "280") for n in range(5000)]
    inserts = [("s1", f"2021-01-15T{n}", "Town", "1", "281") for n in range(500)]
    deliveries = [(n, True, *archive[n]) for n in range(50)] + [
        (99, False, *row) for row in inserts
    ]
    readings_df = merge_deliveries(spark, tmp_path, archive, deliveries)
    assert count_shuffled_rows(readings_df) < 200
    assert_same_rows(
        readings_df,
        [(*row, None) for row in archive[50:]] + [(*row, 99) for row in inserts],
    )


@pytest.mark.parametrize("filter_bits", [20, 1])
def test_read_preserves_uncorrected_duplicates_and_null_key_readings(
    spark, tmp_path, monkeypatch, filter_bits
):
    # A two-word Bloom filter passes nearly every row; false positives must not change the result.
    monkeypatch.setattr(joins, "_FILTER_BITS", filter_bits)
    # Synthetic keys covering nulls, empty strings, invalid dates and valid values, each archived twice.
    unchanged_keys = [
        (None, "mq"),
        ("mq", None),
        (None, None),
        ("s1", ""),
        ("s1", "2014-01-15"),
    ]
    corrected_keys = [
        ("", ""),
        ("", "mq"),
        *[(f"s{n}", "2014-01-16") for n in range(100)],
    ]
    archive = [(*key, None, "", "280") for key in unchanged_keys + corrected_keys] * 2
    deliveries = [
        (1, False, *key, "Town", "1", None)
        for key in unchanged_keys[:3] + corrected_keys
    ]
    assert_same_rows(
        merge_deliveries(spark, tmp_path, archive, deliveries),
        [(*key, None, "", "280", None) for key in unchanged_keys * 2]
        + [(*key, "Town", "1", None, 1) for key in corrected_keys],
    )


def build_statistics_store(tables: Tables, store_dir) -> CorrectedStatistics:
    statistics_fn = partial(large_town_statistics, census=tables.census())
    store = CorrectedStatistics(tables.spark, str(store_dir), statistics_fn)
    store.load(tables.read("weather_obs"))
    return store


def test_statistics_recover_from_failure_between_merge_and_refresh(tables, tmp_path):
    first, second, *rest = make_out_of_order_batches(
        tables.read("weather_feed"), "delivery_id"
    )
    build_statistics_store(tables, tmp_path).apply(first)
    build_statistics_store(tables, tmp_path).readings.merge(second)
    store = build_statistics_store(tables, tmp_path)
    store.readings.compact()
    for batch in rest:
        store.apply(batch)
    expected = get_reference_rows(tables.folder, "monthly_stats_refresh")
    assert_same_rows(store.read().drop("readings"), expected)


def make_town_correction(tables: Tables):
    """Return a correction that reassigns one January 2014 reading to another town."""
    correction = (
        1,
        datetime(2021, 1, 1),
        False,
        "s0",
        "2014-01-15",
        "Stuck 1",
        "01002",
        "290",
    )
    return tables.spark.createDataFrame(
        [correction], tables.read("weather_feed").schema
    )


def assert_town_correction_applied(store: CorrectedStatistics) -> None:
    stats_df = store.read().filter("entity IN ('Stuck 0', 'Stuck 1') AND year = 2014")
    assert_same_rows(stats_df.drop("readings"), [("Stuck 1", 2014, 1, 285.0, 280, 290)])


@pytest.mark.parametrize("broadcasts", ["10MB", "-1"])
def test_correction_recomputes_only_affected_months(
    spark, configure, tables, tmp_path, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    store = build_statistics_store(tables, tmp_path)
    initial_version = store.table.version()
    statistics_fn = store.statistics
    captured_rows = []
    for path in Path(tmp_path, "readings/archive").rglob("*.parquet"):
        if path.parent.name != "period=201401":
            # Corrupt the other months' files so that reading them fails the test.
            path.write_bytes(b"not Parquet")
    store.statistics = lambda summaries_df: captured_rows.extend(
        summaries_df.collect()
    ) or statistics_fn(summaries_df)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.rglob("rdd-*"))

    store.apply(make_town_correction(tables))
    changes_df = store.table.changes(after=initial_version).select(
        "entity", "year", "month"
    )
    assert_same_rows(changes_df, [("Stuck 0", 2014, 1), ("Stuck 1", 2014, 1)])
    recomputed = sorted(
        (row.entity, row.year, row.month, row.observations) for row in captured_rows
    )
    assert recomputed == [("Stuck 0", 2014, 1, 0), ("Stuck 1", 2014, 1, 2)]
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert (
        get_physical_plan(store.readings.versions([201401], 0)).count(
            "/readings/archive/"
        )
        == 1
    )
    assert set(checkpoint_dir.rglob("rdd-*")) <= initial_checkpoints
    assert_town_correction_applied(store)


def test_town_month_is_deleted_and_reinserted_despite_small_town_with_same_name(
    tables, tmp_path
):
    spark = tables.spark
    feed_schema = tables.read("weather_feed").schema
    large_town = ("s1", "2014-01-15", "Twin", "1")
    small_town = ("s2", "2014-01-15", "Twin", "2")
    census_df = spark.createDataFrame([(1, 5000), (2, 10)], "code int, population int")
    store = CorrectedStatistics(
        spark, str(tmp_path), partial(large_town_statistics, census=census_df)
    )
    store.load(
        spark.createDataFrame(
            [(*large_town, "280"), (*small_town, "270")], list(REPORT_COLUMNS)
        )
    )

    store.apply(
        spark.createDataFrame(
            [(1, datetime(2021, 1, 1), True, *large_town, None)], feed_schema
        )
    )
    assert store.read().collect() == []
    store.apply(
        spark.createDataFrame(
            [(2, datetime(2021, 1, 2), False, *large_town, "mq")], feed_schema
        )
    )
    assert_same_rows(store.read(), [("Twin", 2014, 1, 0, None, None, None)])


@pytest.mark.parametrize("filter_bits, most_rows", [(20, 610), (1, 5300)])
def test_uncorrected_readings_in_affected_month_are_aggregated_before_join(
    tables, tmp_path, monkeypatch, filter_bits, most_rows
):
    # A two-word Bloom filter passes nearly every row; false positives must not change the result.
    monkeypatch.setattr(joins, "_FILTER_BITS", filter_bits, raising=False)
    spark = tables.spark
    feed_schema = tables.read("weather_feed").schema
    archive = [("s1", f"2014-01-15T{n}", "Town", "1", str(n)) for n in range(5000)]
    census_df = spark.createDataFrame([(1, 5000)], "code int, population int")
    store = CorrectedStatistics(
        spark, str(tmp_path), partial(large_town_statistics, census=census_df)
    )
    store.load(spark.createDataFrame(archive, list(REPORT_COLUMNS)))

    withdrawals = [(n, datetime(2021, 1, 1), True, *archive[n]) for n in range(300)]
    store.apply(spark.createDataFrame(withdrawals, feed_schema))
    assert_same_rows(store.read(), [("Town", 2014, 1, 4700, 2649.5, 300, 4999)])
    assert store.readings.versions([201401], 0).count() <= most_rows


@pytest.mark.parametrize("written", [False, True])
def test_retry_after_failed_refresh_does_not_double_count(
    tables, tmp_path, monkeypatch, written
):
    store = build_statistics_store(tables, tmp_path)
    original_upsert = store.table.upsert
    monkeypatch.setattr(
        store.table, "upsert", lambda df: (written and original_upsert(df), 1 / 0)
    )
    with pytest.raises(ZeroDivisionError):
        store.apply(make_town_correction(tables))
    store = build_statistics_store(tables, tmp_path)
    store.refresh()
    assert_town_correction_applied(store)


def test_compaction_rewrites_corrected_months_and_removes_join_from_reads(
    spark, tables, tmp_path
):
    store = ReadingStore(spark, str(tmp_path))
    store.load(tables.read("weather_obs"))
    store.merge(make_town_correction(tables))
    rows_before_compaction = store.read().collect()
    store.compact()
    assert [month.name for month in Path(tmp_path, "archive/1").glob("period=*")] == [
        "period=201401"
    ]
    assert "Join" not in get_physical_plan(store.read())
    assert_same_rows(store.read(), rows_before_compaction)

"""Incremental updates of stored tables from feed deliveries and census revisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from seasonvar.jobs.census_store import CensusStore
from seasonvar.jobs.corrections import CorrectedStatistics, ReadingStore
from seasonvar.operators.batches import split_into_batches
from seasonvar.operators.census import large_town_statistics
from seasonvar.plans.tables import Tables
from seasonvar.workspace import new_scratch_path

NUM_BATCHES = 3


def _split_feed_into_batches(tables: Tables) -> list[DataFrame]:
    day_received = unix_date(col("received_at").cast("date"))
    return split_into_batches(tables.read("weather_feed"), day_received, NUM_BATCHES)


def observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's new readings, corrections and withdrawals into the archive.

    The feed is applied in batches, by day of receipt. ``delivery_id`` identifies each row's source
    delivery, and is null for rows from the original archive.
    """
    tables = Tables(spark, folder)
    store = ReadingStore(spark, new_scratch_path(spark, "readings"))
    store.load(tables.read("weather_obs"))
    for batch in _split_feed_into_batches(tables):
        store.merge(batch)
    return store.read().drop("period")


def monthly_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the large towns' monthly statistics, then refresh them incrementally from the feed.

    Each batch recomputes only the town-months in which it adds or removes a reading.
    """
    tables = Tables(spark, folder)
    compute_statistics = partial(large_town_statistics, census=tables.census())
    store = CorrectedStatistics(
        spark, new_scratch_path(spark, "monthly"), compute_statistics
    )
    store.load(tables.read("weather_obs"))
    for batch in _split_feed_into_batches(tables):
        store.apply(batch)
    return store.read().drop("readings")


def census_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert revisions into the stored census and return the current population per town code.

    The revision with the latest year is used, with ties broken by latest publication. A town with
    no revisions keeps its census population and has a null ``census_year``.
    """
    tables = Tables(spark, folder)
    store = CensusStore(spark, new_scratch_path(spark, "census"))
    store.load(tables.read("census_towns"))
    store.merge(tables.read("census_revisions"))
    store.table.compact()
    return store.read()

"""Run the streaming jobs over stored tables until all available input is processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from seasonvar.jobs.corrections import RECENCY_COLUMNS
from seasonvar.plans.tables import Tables
from seasonvar.sources.datasets import dataset_path
from seasonvar.sources.layout import REPORT_COLUMNS
from seasonvar.streaming.ingest import EnrichedFeed, ExportIngest, RecordAlerts
from seasonvar.streaming.sources import replay_as_stream, watch_exports
from seasonvar.streaming.statistics import (
    LiveClusters,
    LiveCorrectedStatistics,
    LiveMonthlyStatistics,
    LiveVariability,
)
from seasonvar.workspace import new_scratch_path

NUM_BATCHES = 3


def _replay_archive(tables: Tables) -> DataFrame:
    columns = [name for name in REPORT_COLUMNS if name != "station_id"]
    return replay_as_stream(
        tables.spark, tables.path("weather_obs"), columns, NUM_BATCHES
    )


def _replay_feed(tables: Tables) -> DataFrame:
    columns = [*REPORT_COLUMNS, *RECENCY_COLUMNS, "withdrawn"]
    return replay_as_stream(
        tables.spark, tables.path("weather_feed"), columns, NUM_BATCHES
    )


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Watch a folder of weather exports, and append each file's typed readings exactly once."""
    landing_path = dataset_path(Tables(spark, folder).restore("weather_csv"), "csv")
    num_files = len(
        spark.read.text(landing_path, recursiveFileLookup=True).inputFiles()
    )
    export_stream = watch_exports(
        spark, landing_path, files_per_batch=math.ceil(num_files / NUM_BATCHES)
    )
    return ExportIngest(spark, new_scratch_path(spark, "ingest")).catch_up(
        export_stream
    )


def stream_enriched_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and deduplicate the large towns' live deliveries, and enrich them with population."""
    tables = Tables(spark, folder)
    job = EnrichedFeed(spark, new_scratch_path(spark, "feed"), tables.census())
    return job.catch_up(_replay_feed(tables))


def stream_record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on live readings outside the archive's min/max for their town and calendar month.

    ``kind`` is ``low`` or ``high``. The feed does not update the historical extremes, and
    redeliveries do not raise duplicate alerts.
    """
    tables = Tables(spark, folder)
    job = RecordAlerts(
        spark, new_scratch_path(spark, "alerts"), tables.read("weather_obs")
    )
    return job.catch_up(_replay_feed(tables))


def stream_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the large towns' monthly statistics from a stream of readings."""
    tables = Tables(spark, folder)
    job = LiveMonthlyStatistics(
        spark, new_scratch_path(spark, "monthly"), tables.census()
    )
    return job.catch_up(_replay_archive(tables))


def stream_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the three clustering features, so a refit need not rescan readings."""
    tables = Tables(spark, folder)
    job = LiveVariability(spark, new_scratch_path(spark, "features"), tables.census())
    return job.catch_up(_replay_archive(tables))


def stream_cluster_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Update cluster labels after each micro-batch, warm-starting from the previous centres."""
    tables = Tables(spark, folder)
    job = LiveClusters(spark, new_scratch_path(spark, "clusters"), tables.census())
    return job.catch_up(_replay_archive(tables))


def stream_corrected_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the feed's monthly statistics, retracting values superseded by corrections."""
    job = LiveCorrectedStatistics(spark, new_scratch_path(spark, "corrected"))
    return job.catch_up(_replay_feed(Tables(spark, folder)))

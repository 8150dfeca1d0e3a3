"""Streaming jobs that append readings or alerts to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from seasonvar.operators.census import POPULATION_THRESHOLD, filter_large_town_readings
from seasonvar.operators.cleaning import (
    filter_not_null,
    filter_threshold,
    clean_named_readings,
)
from seasonvar.operators.joins import lookup_join, measure_size_bytes
from seasonvar.operators.statistics import (
    TOWN_MONTH_KEYS,
    filter_valid_summaries,
    summarize,
)
from seasonvar.streaming.base import AppendStreamJob, StreamStaticJoinJob
from seasonvar.workspace import pinned

_READING_SCHEMA = (
    "obs_date date, entity string, code string, reading int, year int, month int"
)


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate on ``delivery_id``, regardless of how late a duplicate arrives."""
    return deliveries_df.dropDuplicates(["delivery_id"])


def _extract_valid_readings(deliveries_df: DataFrame) -> DataFrame:
    """Return deduplicated, typed readings, excluding withdrawals and rows without a town name."""
    valid_df = filter_not_null(
        deliveries_df.filter(~col("withdrawn")), "communes__name_"
    )
    raw_df = valid_df.select(
        "delivery_id", "obs_date", "communes__name_", "communes__code_", "temperature"
    )
    return clean_named_readings(deduplicate_deliveries(raw_df), keep=["delivery_id"])


class ExportIngest(AppendStreamJob):
    """Appends typed readings that have a town name from incoming exports."""

    schema = _READING_SCHEMA

    def rows(self, stream_df: DataFrame) -> DataFrame:
        return clean_named_readings(stream_df)


class EnrichedFeed(StreamStaticJoinJob):
    """Appends deduplicated, typed deliveries for large towns, enriched with the town's population.

    Corrections are appended as separate rows, and withdrawals are ignored.
    """

    schema = f"delivery_id bigint, {_READING_SCHEMA}, population int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        census: DataFrame,
        threshold: float = POPULATION_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.census = pinned(filter_threshold(census, threshold))
        self.threshold = threshold

    def rows(self, stream_df: DataFrame) -> DataFrame:
        return _extract_valid_readings(stream_df)

    def joined(self, batch_df: DataFrame) -> DataFrame:
        return filter_large_town_readings(batch_df, self.census, self.threshold)


class RecordAlerts(StreamStaticJoinJob):
    """Appends an alert for each delivery outside the historical range for its town and month.

    Record lows and highs are computed from the archive once, when the job is created.
    """

    schema = (
        "delivery_id bigint, entity string, obs_date date, reading int, "
        "kind string, record_low int, record_high int"
    )

    def __init__(self, spark: SparkSession, folder: str, archive_df: DataFrame) -> None:
        super().__init__(spark, folder)
        summaries_df = filter_valid_summaries(
            summarize(clean_named_readings(archive_df), TOWN_MONTH_KEYS)
        )
        extremes_df = summaries_df.select(
            *TOWN_MONTH_KEYS, "min_reading", "max_reading"
        )
        self.records = pinned(
            extremes_df.toDF(*TOWN_MONTH_KEYS, "record_low", "record_high")
        )
        self._record_bytes = measure_size_bytes(self.records)

    def rows(self, stream_df: DataFrame) -> DataFrame:
        return _extract_valid_readings(stream_df)

    def joined(self, batch_df: DataFrame) -> DataFrame:
        low = col("record_low")
        high = col("record_high")
        reading = col("reading")
        kind = when(reading < low, "low").when(reading > high, "high").alias("kind")
        joined_df = lookup_join(
            batch_df, self.records, TOWN_MONTH_KEYS, known_bytes=self._record_bytes
        )
        alerts_df = joined_df.select(
            "delivery_id", "entity", "obs_date", "reading", kind, low, high
        )
        return filter_not_null(alerts_df, "kind")

"""Incrementally apply corrections and withdrawals to stored readings and monthly statistics.

A reading is keyed by its station id and raw timestamp string. When a key has several deliveries,
the one with the latest ``received_at`` wins, with ties broken by the highest ``delivery_id``,
regardless of processing order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct
from pyspark.sql.types import StructType

from seasonvar.functions.parsing import parse_int, parse_local_date
from seasonvar.operators.joins import flag_possible_matches
from seasonvar.operators.statistics import (
    TOWN_YEAR_MONTH_KEYS,
    build_summary_aggregates,
)
from seasonvar.sources import editions, files
from seasonvar.sources.keyed_table import DELETED_COLUMN, KeyedTable
from seasonvar.sources.layout import REPORT_COLUMNS

READING_KEY_COLUMNS = ("station_id", "obs_date")
RECENCY_COLUMNS = ("received_at", "delivery_id")
MONTHLY_SCHEMA = (
    "entity string, year int, month int, readings bigint, "
    "avg_reading double, min_reading int, max_reading int"
)

_TYPED_SCHEMA = (
    ", ".join(f"{name} string" for name in REPORT_COLUMNS) + ", reading int, period int"
)
_ARCHIVE_SCHEMA = f"{_TYPED_SCHEMA}, replaced boolean"
_CORRECTION_SCHEMA = (
    f"{_TYPED_SCHEMA}, received_at timestamp_ntz, delivery_id bigint, withdrawn boolean"
)
_TOWN_PERIOD_KEYS = ["entity", "period"]
_NAME_CODE_PERIOD_KEYS = ["communes__name_", "communes__code_", "period"]
_SINGLE_ROW_SUMMARY_EXPRS = (
    "1L AS observations",
    "bigint(reading IS NOT NULL) AS readings",
    "double(reading) AS total",
    "reading AS min_reading",
    "reading AS max_reading",
)

# A period is a month encoded as yyyymm, or 0 for readings whose date cannot be parsed.
_PERIOD_EXPR = "coalesce(year * 100 + month, 0) AS period"
_YEAR_MONTH_EXPRS = (
    "int(nullif(period, 0) div 100) AS year",
    "nullif(period, 0) % 100 AS month",
)


def _add_reading_and_period(reports_df: DataFrame) -> DataFrame:
    """Add ``reading`` and ``period`` columns. All versions of a reading have the same period."""
    parsed_df = reports_df.withColumns(
        {"day": parse_local_date("obs_date"), "reading": parse_int("temperature")}
    )
    parsed_df = parsed_df.selectExpr("*", "year(day) AS year", "month(day) AS month")
    return parsed_df.selectExpr("*", _PERIOD_EXPR).drop("day", "year", "month")


def _summarize_readings(versions_df: DataFrame) -> DataFrame:
    """Aggregate ``current`` readings by code, name and period, and flag ``touched`` groups."""
    named_df = versions_df.filter("communes__name_ IS NOT NULL").withColumnsRenamed(
        {"communes__name_": "entity", "communes__code_": "code"}
    )
    summaries_df = named_df.groupBy("code", *_TOWN_PERIOD_KEYS).agg(
        expr("sum(if(current, observations, 0)) AS observations"),
        expr("sum(if(current, readings, 0)) AS readings"),
        expr("sum(if(current, total, null)) AS total"),
        expr("min(if(current, min_reading, null)) AS min_reading"),
        expr("max(if(current, max_reading, null)) AS max_reading"),
        F.max("touched").alias("touched"),
    )
    return summaries_df.selectExpr("*", *_YEAR_MONTH_EXPRS)


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each reading, dropping rows with a null key column."""
    value_columns = [
        name
        for name in deliveries_df.columns
        if name not in (*READING_KEY_COLUMNS, *RECENCY_COLUMNS)
    ]
    latest = F.max(struct(*RECENCY_COLUMNS, *value_columns)).alias("latest")
    keyed_df = deliveries_df.dropna(subset=list(READING_KEY_COLUMNS))
    return (
        keyed_df.groupBy(*READING_KEY_COLUMNS)
        .agg(latest)
        .select(*READING_KEY_COLUMNS, "latest.*")
    )


class ReadingStore:
    """Merge-on-read store with a month-partitioned archive and a table of the latest deliveries.

    A merge writes only its own batch, and reads filter out archive rows superseded by recent
    batches. After ``max_unfolded`` batches, compaction rewrites the affected partitions with those
    rows flagged, so reads no longer need a join to exclude them. Withdrawals are kept permanently
    as tombstones so that an older, late-arriving delivery cannot restore a reading.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_unfolded: int = 16
    ) -> None:
        self.spark = spark
        self.max_unfolded = max_unfolded
        self.corrections = KeyedTable(
            spark,
            f"{folder}/corrections",
            _CORRECTION_SCHEMA,
            READING_KEY_COLUMNS,
            precedence=RECENCY_COLUMNS,
            partition="period",
        )
        self._archive = f"{folder}/archive"
        self._months = editions.VersionReader(
            spark, StructType.fromDDL(_ARCHIVE_SCHEMA), "period"
        )

    def load(self, archive_df: DataFrame) -> None:
        """Write the initial archive, unless a previous run already did."""
        if not self._editions():
            typed_df = _add_reading_and_period(archive_df.select(*REPORT_COLUMNS))
            self._write_edition(typed_df.withColumn("replaced", lit(False)), 0)

    def merge(self, deliveries_df: DataFrame) -> None:
        """Atomically merge a batch of new readings, corrections and withdrawals."""
        batch_df = get_latest_deliveries(
            deliveries_df.select(*REPORT_COLUMNS, *RECENCY_COLUMNS, "withdrawn")
        )
        self.corrections.upsert(_add_reading_and_period(batch_df))
        if self.corrections.version() - self._folded() >= self.max_unfolded:
            self.compact()

    def compact(self) -> None:
        """Rewrite only the archive partitions that were corrected since the last compaction."""
        version = self.corrections.version()
        changes_df = self.corrections.changes(self._folded())
        if self._editions() and version > self._folded():
            corrected_keys_df = changes_df.select(
                *READING_KEY_COLUMNS, lit(True).alias("corrected")
            ).distinct()
            archive_df = self.archived(editions.list_partitions(changes_df, "period"))
            archive_df = archive_df.join(
                corrected_keys_df, list(READING_KEY_COLUMNS), "left"
            )
            is_replaced = col("replaced") | col("corrected").isNotNull()
            self._write_edition(
                archive_df.withColumn("replaced", is_replaced).drop("corrected"),
                version,
            )

    def read(self) -> DataFrame:
        """Return current readings with ``period``. Archive rows have a null ``delivery_id``."""
        unchanged_df = self.archived().filter("NOT replaced")
        if self.corrections.version() > self._folded():
            unchanged_df = self._without(
                unchanged_df, self.corrections.changes(after=self._folded())
            )
        corrections_df = self.corrections.read().filter("NOT withdrawn")
        combined_df = unchanged_df.unionByName(corrections_df, allowMissingColumns=True)
        return combined_df.select(*REPORT_COLUMNS, "period", "delivery_id")

    def archived(self, periods: Sequence[int] | None = None) -> DataFrame:
        """Return archive rows, including replaced ones, scanning only the given partitions."""
        return self._months.read(self._edition_folders(), periods)

    def versions(self, periods: Sequence[int], since: int) -> DataFrame:
        """Summarize all stored reading versions in ``periods``, with name, code and ``period``.

        ``current`` indicates whether the summarized versions are in effect. ``touched`` indicates
        whether their reading was affected by a merge after corrections version ``since``.
        """
        previous_df = self.corrections.stored_rows(since, periods).withColumn(
            "touched", lit(False)
        )
        deliveries_df = previous_df.union(
            self.corrections.changes(since).withColumn("touched", lit(True))
        )
        # A reading has at most one delivery per directory, which bounds the window partition size.
        key_window = Window.partitionBy(*READING_KEY_COLUMNS)
        recency_rank = row_number().over(
            key_window.orderBy(*map(desc, RECENCY_COLUMNS))
        )
        versions_df = deliveries_df.withColumns(
            {"latest": recency_rank == 1, "touched": F.max("touched").over(key_window)}
        )
        versions_df = versions_df.selectExpr(
            *_NAME_CODE_PERIOD_KEYS,
            *_SINGLE_ROW_SUMMARY_EXPRS,
            "latest AND NOT withdrawn AS current",
            "touched",
        )
        return versions_df.unionByName(self._archived_versions(periods, deliveries_df))

    def _without(self, archive_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        """Return the archive rows that have no matching delivery.

        Only possible matches are shuffled for the anti join; the remaining rows are read in a
        separate scan. Deliveries for months missing from the archive are dropped first, since they
        would only saturate the pre-join filter.
        """
        partition_groups = self._months.current_partitions(
            self._edition_folders()
        ).values()
        deliveries_df = deliveries_df.filter(
            editions.build_partition_filter(
                "period", sorted(set().union(*partition_groups))
            )
        )
        archive_df = flag_possible_matches(
            archive_df, deliveries_df, READING_KEY_COLUMNS, "possible"
        )
        false_positives_df = archive_df.filter("possible").join(
            deliveries_df, list(READING_KEY_COLUMNS), "left_anti"
        )
        return (
            archive_df.filter("NOT possible")
            .unionByName(false_positives_df)
            .drop("possible")
        )

    def _archived_versions(
        self, periods: Sequence[int], deliveries_df: DataFrame
    ) -> DataFrame:
        """Return the archive summaries for :meth:`versions`.

        Corrections are rare but can affect any month. Only readings that may match a delivery keep
        their timestamp; the rest are pre-aggregated by station before the shuffle.
        """
        partition_groups = self._months.current_partitions(
            self._edition_folders()
        ).values()
        periods = sorted(set().union(*partition_groups).intersection(periods))
        deliveries_df = deliveries_df.filter(
            editions.build_partition_filter("period", periods)
        )
        archive_df = flag_possible_matches(
            self.archived(periods), deliveries_df, READING_KEY_COLUMNS, "possible"
        )
        archive_df = archive_df.withColumn(
            "obs_date", expr("if(possible, obs_date, null)")
        )
        summaries_df = archive_df.groupBy(
            *READING_KEY_COLUMNS, *_NAME_CODE_PERIOD_KEYS
        ).agg(*build_summary_aggregates())
        # Adding period to the join key forces both sides to shuffle for the join itself. AQE needs
        # this to split the skewed partition when a station is archived under very many names.
        corrected_keys_df = deliveries_df.groupBy(*READING_KEY_COLUMNS).agg(
            F.max("period").alias("period"), F.max("touched").alias("touched")
        )
        joined_df = summaries_df.join(
            corrected_keys_df, [*READING_KEY_COLUMNS, "period"], "left"
        ).drop(*READING_KEY_COLUMNS)
        return joined_df.withColumns(
            {"current": expr("touched IS NULL"), "touched": expr("touched IS TRUE")}
        )

    def _edition_folders(self) -> list[str]:
        return [f"{self._archive}/{version}" for version in self._editions()]

    def _editions(self) -> list[int]:
        """List the corrections versions at which archive partitions were written, newest first."""
        versions = sorted(
            map(int, files.children(self.spark, self._archive)), reverse=True
        )
        return [
            v
            for v in versions
            if files.is_write_complete(self.spark, f"{self._archive}/{v}")
        ]

    def _folded(self) -> int:
        return max(self._editions(), default=0)

    def _write_edition(self, df: DataFrame, version: int) -> None:
        editions.write_version(df, f"{self._archive}/{version}", "period")


class CorrectedStatistics:
    """Monthly statistics per town, incrementally maintained from a :class:`ReadingStore`.

    Aggregates such as the minimum are not invertible, so a refresh scans the batch's months once
    and recomputes every town-month that contains any version of a corrected reading. Readings,
    corrections and statistics are all partitioned and compacted by month, so other months' files
    are neither read nor written.

    ``statistics`` rolls up summaries by code, name, year and month into one row per name, year and
    month, and must not change during the lifetime of a store. It may filter out codes but must keep
    summaries with no remaining readings, because a town-month is deleted when it is returned with
    zero ``observations``. Apply value filters to the result of :meth:`read` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        statistics: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.statistics = statistics
        self.readings = ReadingStore(spark, f"{folder}/readings")
        schema = f"{MONTHLY_SCHEMA}, period int"
        self.table = KeyedTable(
            spark, f"{folder}/monthly", schema, _TOWN_PERIOD_KEYS, partition="period"
        )
        self._progress = f"{folder}/refreshed"

    def load(self, archive_df: DataFrame) -> None:
        """Load the archive and its statistics before the first batch, unless already loaded."""
        self.readings.load(archive_df)
        if not self.table.version():
            versions_df = self.readings.archived().selectExpr(
                *_NAME_CODE_PERIOD_KEYS,
                *_SINGLE_ROW_SUMMARY_EXPRS,
                "true AS current",
                "true AS touched",
            )
            self.table.load(self._summed_up(_summarize_readings(versions_df)))

    def apply(self, deliveries_df: DataFrame) -> None:
        """Merge a batch and refresh the statistics. This operation is idempotent."""
        self.readings.merge(deliveries_df)
        self.refresh()

    def refresh(self) -> None:
        """Process all merges since the last completed refresh, including after an interruption."""
        refreshed_version = max(
            map(int, files.children(self.spark, self._progress)), default=0
        )
        corrections = self.readings.corrections
        version = corrections.version()
        if periods := editions.list_partitions(
            corrections.changes(refreshed_version), "period"
        ):
            summaries_df = _summarize_readings(
                self.readings.versions(periods, refreshed_version)
            )
            # Partition by the statistics' grouping keys so that they need no additional shuffle.
            any_touched = F.max("touched").over(
                Window.partitionBy(*TOWN_YEAR_MONTH_KEYS)
            )
            updates_df = self._summed_up(
                summaries_df.withColumn("touched", any_touched).filter("touched")
            )
            self.table.upsert(
                updates_df.selectExpr("*", f"observations = 0 AS {DELETED_COLUMN}")
            )
        files.touch(self.spark, f"{self._progress}/{version}")

    def read(self, periods: Sequence[int] | None = None) -> DataFrame:
        """Return the statistics for the given yyyymm periods, or for all periods by default."""
        return self.table.read(partitions=periods).drop("period")

    def _summed_up(self, summaries_df: DataFrame) -> DataFrame:
        return self.statistics(summaries_df).selectExpr("*", _PERIOD_EXPR)

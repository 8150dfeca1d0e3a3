"""Streaming jobs that incrementally update monthly statistics, features and cluster labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from seasonvar.jobs.corrections import MONTHLY_SCHEMA, CorrectedStatistics
from seasonvar.operators.census import POPULATION_THRESHOLD, join_towns, get_large_towns
from seasonvar.operators.cleaning import clean_named_readings
from seasonvar.operators.clustering import ClusterModel, KMeansSettings
from seasonvar.operators.joins import lookup_join
from seasonvar.operators.lloyd import fit_with_warm_start
from seasonvar.operators.statistics import (
    CODE_YEAR_MONTH_KEYS,
    DEVIATION_COLUMNS,
    TOWN_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    merge_summaries,
    filter_valid_summaries,
    compute_interannual_variability,
    weight_summaries,
    summarize,
    filter_sufficient_history,
)
from seasonvar.sources import files
from seasonvar.sources.keyed_table import KeyedTable
from seasonvar.streaming.base import StreamJob
from seasonvar.workspace import persisted

_SUMMARY_SCHEMA = (
    "code string, entity string, year int, month int, observations bigint, readings bigint, "
    "total double, min_reading int, max_reading int"
)
_FEATURE_SCHEMA = "entity string, month int, " + ", ".join(
    f"{name} double" for name in DEVIATION_COLUMNS
)


class LiveMonthlyStatistics(StreamJob):
    """Maintains monthly statistics for large towns from a stream of raw readings.

    The state store holds one running aggregate per code, name, year and month, so skewed towns are
    pre-aggregated before the shuffle and only aggregates are joined to the census. Each micro-batch
    upserts the changed aggregates as totals rather than deltas, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        census: DataFrame,
        threshold: float = POPULATION_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.towns = get_large_towns(census, threshold).select("town", "copies")
        self.summaries = KeyedTable(
            spark, f"{folder}/summaries", _SUMMARY_SCHEMA, CODE_YEAR_MONTH_KEYS
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        summaries_df = summarize(clean_named_readings(stream_df), CODE_YEAR_MONTH_KEYS)
        return summaries_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.summaries.upsert(weight_summaries(join_towns(updates_df, self.towns)))

    def read(self) -> DataFrame:
        monthly_df = merge_summaries(self.summaries.read(), TOWN_YEAR_MONTH_KEYS)
        return monthly_df.select(*StructType.fromDDL(MONTHLY_SCHEMA).names)


class LiveVariability(LiveMonthlyStatistics):
    """Also recomputes the clustering features for the town-months affected by each micro-batch."""

    @property
    def features(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/features", _FEATURE_SCHEMA, TOWN_MONTH_KEYS
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        previous_version = self.summaries.version()
        super()._store(updates_df, batch_id)
        changed_keys_df = self.summaries.changes(after=previous_version).select(
            *TOWN_MONTH_KEYS
        )

        def filter_changed_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, changed_keys_df, TOWN_MONTH_KEYS, "left_semi", null_safe=True
            )

        monthly_df = merge_summaries(
            self.summaries.read(narrow=filter_changed_keys), TOWN_YEAR_MONTH_KEYS
        )
        self.features.upsert(compute_interannual_variability(monthly_df))

    def read(self) -> DataFrame:
        return self.features.read()


class LiveClusters(LiveVariability):
    """Also refits k-means after each micro-batch, warm-starting from the previous centroids.

    The warm start keeps cluster IDs stable across batches. Each batch saves a model, and
    town-months are labelled with the latest model at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        census: DataFrame,
        threshold: float = POPULATION_THRESHOLD,
        kmeans: KMeansSettings = KMeansSettings(),
    ) -> None:
        super().__init__(spark, folder, census, threshold)
        self.kmeans = kmeans

    def model(self, before_batch: int | None = None) -> ClusterModel:
        """Load the latest model, optionally considering only batches before ``before_batch``."""
        models_path = f"{self.folder}/models"
        for batch_id in sorted(
            map(int, files.children(self.spark, models_path)), reverse=True
        ):
            in_range = before_batch is None or batch_id < before_batch
            if in_range and files.is_write_complete(
                self.spark, f"{models_path}/{batch_id}"
            ):
                return ClusterModel.load(self.spark, f"{models_path}/{batch_id}")
        return ClusterModel(DEVIATION_COLUMNS, ())

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        super()._store(updates_df, batch_id)
        with persisted(
            filter_sufficient_history(self.features.read()), "MEMORY_AND_DISK"
        ) as features_df:
            model = fit_with_warm_start(
                features_df, self.model(before_batch=batch_id), self.kmeans
            )
        if model.centres:
            model.save(self.spark, f"{self.folder}/models/{batch_id}")

    def read(self) -> DataFrame:
        return self.model().assign(filter_sufficient_history(self.features.read()))


class LiveCorrectedStatistics(StreamJob):
    """Maintains monthly statistics over the feed's current readings, regardless of town size.

    A correction or withdrawal retracts the reading's previous value.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = CorrectedStatistics(
            spark,
            folder,
            lambda summaries_df: merge_summaries(summaries_df, TOWN_YEAR_MONTH_KEYS),
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.apply(batch_df)
        )

    def read(self) -> DataFrame:
        return filter_valid_summaries(self.store.read())

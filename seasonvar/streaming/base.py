"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seasonvar.sources import files
from seasonvar.workspace import persisted


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under ``folder``.

    A job recreated with the same folder resumes after the last completed micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class AppendStreamJob(StreamJob):
    """A job that appends to a Parquet table. The file sink's log ensures exactly-once writes."""

    schema: str

    @abstractmethod
    def rows(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.rows(stream_df).writeStream
        return writer.format("parquet").option("path", f"{self.folder}/table")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class StreamStaticJoinJob(StreamJob):
    """A job that joins each micro-batch to a static table and appends the result.

    Unlike a stream, a micro-batch can be counted, so the join can spread each skewed key over as
    many tasks as that batch requires. Each batch is written to its own folder, which becomes
    visible once the write completes and is overwritten if the batch is retried.
    """

    schema: str

    @abstractmethod
    def rows(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to join."""

    @abstractmethod
    def joined(self, batch_df: DataFrame) -> DataFrame:
        """Join a micro-batch from :meth:`rows` to the static table and return the output rows."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.rows(stream_df).writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df, "MEMORY_AND_DISK"):
            writer = self.joined(batch_df).write.options(**files.SUCCESS_MARKER_OPTIONS)
            # Force a full read: Spark commits a batch's state only as the batch is consumed, and a
            # join to an empty table would skip that.
            batch_df.write.format("noop").mode("append").save()
            writer.parquet(f"{self.folder}/table/{batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        batch_ids = sorted(map(int, files.children(self.spark, f"{self.folder}/table")))
        paths = [f"{self.folder}/table/{batch_id}" for batch_id in batch_ids]
        if paths and not files.is_write_complete(self.spark, paths[-1]):
            paths.pop()
        return self.spark.read.schema(self.schema).parquet(*paths)

"""Scratch paths, checkpointing and caching for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Storage levels supported for caching features.
STORAGE_LEVELS = (
    "MEMORY_ONLY",
    "MEMORY_AND_DISK",
    "DISK_ONLY",
    "MEMORY_AND_DISK_DESER",
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    Local sessions fall back to a temporary folder. On a cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="seasonvar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/seasonvar/{prefix}-{uuid.uuid4().hex}"


def pinned(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def storage_level(name: str | None) -> StorageLevel | None:
    """Look up a storage level by name, returning ``None`` (no caching) if no name is given."""
    if not name:
        return None
    if name not in STORAGE_LEVELS:
        raise ValueError(
            f"Unknown storage level {name!r}; use one of {', '.join(STORAGE_LEVELS)}."
        )
    return getattr(StorageLevel, name)


@contextmanager
def persisted(frame: DataFrame, level_name: str | None) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block and unpersist it on exit."""
    level = storage_level(level_name)
    if level is None:
        yield frame
        return
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()

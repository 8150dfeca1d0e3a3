"""Reconciliation of two copies of a table that may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, nullif

from seasonvar.functions.parsing import parse_int
from seasonvar.operators.joins import MAX_BLOOM_FILTER_KEYS, flag_possible_matches

# Prefiltering scans both sides again, so it is only worthwhile if it rules out most of the archive.
_MAX_PREFILTER_RATIO = 0.25


def _should_prefilter(archive: DataFrame, most_exported: int | None) -> bool:
    if most_exported is None or most_exported > MAX_BLOOM_FILTER_KEYS:
        return False
    return most_exported <= _MAX_PREFILTER_RATIO * archive.count()


def _count_rows_by_content(combined: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in the archive and in the export."""
    return combined.groupBy(*combined.drop("_archived").columns).agg(
        count_if("_archived").alias("_old"), count_if(~col("_archived")).alias("_new")
    )


def _count_rows_by_content_prefiltered(
    combined: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`_count_rows_by_content`, but archive rows that cannot match skip aggregation."""
    exported = combined.filter("NOT _archived")
    archived = flag_possible_matches(
        combined.filter("_archived"), exported, keys, "_possible"
    )
    candidates = archived.filter("_possible").drop("_possible").unionByName(exported)
    unmatched = archived.filter("NOT _possible").withColumns(
        {"_old": lit(1), "_new": lit(0)}
    )
    return _count_rows_by_content(candidates).unionByName(
        unmatched.drop("_archived", "_possible")
    )


def reconcile(
    archive: DataFrame,
    export: DataFrame,
    keys: Sequence[str],
    most_exported: int | None = None,
) -> DataFrame:
    """Return ``archive_rows``, ``export_rows``, ``matched_rows`` and a ``status`` for each key.

    Rows are matched one-to-one on their content, meaning all non-key columns. The status is
    ``added`` if the key is only in the export, ``lost`` if it is only in the archive, ``same`` if
    every row is matched, and ``changed`` otherwise. Nulls compare equal. The two sides are unioned
    and aggregated rather than joined, so heavily duplicated keys are reduced map-side.

    ``most_exported`` is an upper bound on the export's row count and only affects performance. If
    it is small relative to the archive, a Bloom filter identifies archive rows whose key is absent
    from the export, and those are shuffled only once, without their content columns.
    """
    combined = archive.withColumn("_archived", lit(True)).unionByName(
        export.withColumn("_archived", lit(False))
    )
    use_prefilter = _should_prefilter(archive, most_exported)
    content_counts = (
        _count_rows_by_content_prefiltered(combined, keys)
        if use_prefilter
        else _count_rows_by_content(combined)
    )
    key_counts = content_counts.groupBy(*keys).agg(
        F.sum("_old").alias("archive_rows"),
        F.sum("_new").alias("export_rows"),
        F.sum(least("_old", "_new")).alias("matched_rows"),
    )
    return key_counts.selectExpr(
        "*",
        """CASE WHEN archive_rows = 0 THEN 'added'
                WHEN export_rows = 0 THEN 'lost'
                WHEN matched_rows = greatest(archive_rows, export_rows) THEN 'same'
                ELSE 'changed' END AS status""",
    )


def reconcile_reports(
    archive: DataFrame, export: DataFrame, most_exported: int | None = None
) -> DataFrame:
    """Run :func:`reconcile` on raw reports, keyed by station and unparsed observation time.

    Only the columns the main job reads are compared: the name, and the code and temperature parsed
    as integers. Empty strings are treated as null, since an export cannot distinguish the two.
    """
    keys = ["station_id", "obs_date"]
    string_cols = [
        nullif(name, lit("")).alias(name) for name in (*keys, "communes__name_")
    ]
    int_cols = [
        parse_int(name).alias(name) for name in ("communes__code_", "temperature")
    ]
    archive = archive.select(*string_cols, *int_cols)
    export = export.select(*string_cols, *int_cols)
    return reconcile(archive, export, keys, most_exported)

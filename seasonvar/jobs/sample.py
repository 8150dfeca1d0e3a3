"""Sample towns with their complete history to create small inputs for trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from seasonvar.operators.cleaning import filter_not_null
from seasonvar.operators.ranking import get_rows_at_positions
from seasonvar.sources.datasets import write_dataset

_TOWN_NAME_COLUMN = "communes__name_"


def sample_towns(raw_df: DataFrame, share: float = 0.1, seed: int = 1) -> DataFrame:
    """Return all raw rows for a random ``share`` of the town names, selecting at least one name.

    Each name is hashed with the seed, and the names with the lowest hashes are selected. Selection
    is independent of row order and of the number of rows per name. Rows are filtered against a hash
    cutoff, which avoids a join.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {share}.")
    name_hash = xxhash64(lit(seed).cast("bigint"), col(_TOWN_NAME_COLUMN))
    named_df = filter_not_null(raw_df, _TOWN_NAME_COLUMN)
    hashes_df = (
        named_df.select(_TOWN_NAME_COLUMN).distinct().select(name_hash.alias("ticket"))
    )
    cutoff_rows = get_rows_at_positions(
        hashes_df, ["ticket"], lambda num_names: [max(round(num_names * share), 1) - 1]
    )
    return (
        named_df.filter(name_hash <= cutoff_rows[0].ticket) if cutoff_rows else named_df
    )


def write_town_sample(
    raw_df: DataFrame, stem: str, share: float = 0.1, seed: int = 1
) -> None:
    """Write the output of :func:`sample_towns` as a Parquet dataset that the main job can read."""
    write_dataset(sample_towns(raw_df, share, seed), stem)

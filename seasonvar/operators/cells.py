"""Spatial partitioning of low-dimensional points into cells with similar point counts.

Each point has a ``pool`` grouping key and a ``position``, an array of doubles. Each pool is split
into slabs at quantiles of the first axis, each slab at its own quantiles of the second, and so on
(Leutenegger et al., "STR: A Simple and Efficient Algorithm for R-Tree Packing", ICDE 1997). Cell
boundaries are stored in lookup tables and joined to the points, so the number of cells scales with
the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    struct,
)

from seasonvar.operators.joins import BROADCAST_BYTES, lookup_join, measure_size_bytes
from seasonvar.workspace import pinned

CELL_KEYS = ["pool", "cell"]
_NUM_QUANTILES = 1024
# Spark parses and analyses a single string much faster than a thousand numeric literals.
_QUANTILE_FRACTIONS_SQL = ",".join(
    str(step / _NUM_QUANTILES) for step in range(1, _NUM_QUANTILES)
)
# Upper bound: per point, a boundary table has at most one row (four 8-byte words) and one boundary.
_CUT_BYTES_PER_POINT = 40


def _cuts(
    points_df: DataFrame, axis: int, remaining_axes: int, points_per_cell: int
) -> DataFrame:
    fractions_sql = f"CAST(split('{_QUANTILE_FRACTIONS_SQL}', ',') AS array<double>)"
    quantiles_df = points_df.groupBy(*CELL_KEYS).agg(
        expr(f"percentile_approx(position[{axis}], {fractions_sql}) AS quantiles"),
        expr(
            f"round(pow(count(*) / {points_per_cell}, 1 / {remaining_axes})) AS parts"
        ),
    )
    num_slabs_sql = f"int(least(greatest(parts, 1), {_NUM_QUANTILES}))"
    boundaries_sql = f"transform(sequence(1, {num_slabs_sql}), i -> get(quantiles, i * {_NUM_QUANTILES} div {num_slabs_sql} - 1))"
    return pinned(
        quantiles_df.selectExpr(
            *CELL_KEYS, f"array_distinct(array_compact({boundaries_sql})) AS cuts"
        )
    )


def _subcell_sql(value_sql: str) -> str:
    return f"cell * {_NUM_QUANTILES} + size(filter(cuts, cut -> cut <= {value_sql}))"


def _assign_subcells(
    points_df: DataFrame, boundaries_df: DataFrame, size_bytes: int, subcell_sql: str
) -> DataFrame:
    joined_df = lookup_join(points_df, boundaries_df, CELL_KEYS, known_bytes=size_bytes)
    return joined_df.withColumn("cell", expr(subcell_sql)).drop("cuts")


class CellPartitioner:
    """Partition materialized points into cells. ``points`` holds them with a ``cell`` column.

    A boundary table's size is measured only if the upper bound from ``num_points`` exceeds the
    broadcast limit. Recomputing a broadcast join is cheaper than storing its result, so points are
    materialized again only after a shuffle join.
    """

    def __init__(
        self,
        points_df: DataFrame,
        num_points: int,
        num_dimensions: int,
        points_per_cell: int,
    ) -> None:
        self.points = points_df.withColumn("cell", lit(0).cast("long"))
        self._cuts = []
        max_size_bytes = num_points * _CUT_BYTES_PER_POINT
        broadcast_limit = BROADCAST_BYTES["auto"]
        for axis in range(num_dimensions):
            boundaries_df = _cuts(
                self.points, axis, num_dimensions - axis, points_per_cell
            )
            size_bytes = (
                max_size_bytes
                if max_size_bytes <= broadcast_limit
                else measure_size_bytes(boundaries_df)
            )
            self._cuts.append((boundaries_df, size_bytes))
            assigned_df = _assign_subcells(
                self.points,
                boundaries_df,
                size_bytes,
                _subcell_sql(f"position[{axis}]"),
            )
            self.points = (
                assigned_df if size_bytes <= broadcast_limit else pinned(assigned_df)
            )

    def within_reach(self, points_df: DataFrame) -> DataFrame:
        """Explode each point into one row per ``cell`` within its ``radius`` along every axis."""
        points_df = points_df.withColumn("cell", lit(0).cast("long"))
        for axis, boundaries_and_size in enumerate(self._cuts):
            first_cell, last_cell = (
                _subcell_sql(f"position[{axis}] {sign} radius") for sign in "-+"
            )
            points_df = _assign_subcells(
                points_df,
                *boundaries_and_size,
                f"explode(sequence({first_cell}, {last_cell}))",
            )
        return points_df


def pack_cell_rows(
    df: DataFrame, id_col: str, block_size: int, *columns: str
) -> DataFrame:
    """Pack each cell's rows into balanced blocks of at most ``block_size``, one array per column."""
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(id_col)
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_id = row_number().over(cell_window) % ceil(
        count("*").over(unbounded_window) / block_size
    )
    members = collect_list(struct(id_col, *columns)).alias("members")
    blocks_df = (
        df.withColumn("block", block_id).groupBy(*CELL_KEYS, "block").agg(members)
    )
    return blocks_df.select(
        *CELL_KEYS, *[f"members.{column}" for column in (id_col, *columns)]
    )

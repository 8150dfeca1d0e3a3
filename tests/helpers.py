from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from seasonvar.plans.sql import load_statement, expand_query
from tests.awkward_tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    return database(folder).sql(expand_query(sql)).fetchall()


def load_year_profiles(folder: str) -> dict[str, np.ndarray]:
    """Return the 36 standard deviations (3 per month) of each town with data for all 12 months."""
    sql = """SELECT entity, flatten(list([std_avg, std_min, std_max] ORDER BY month))
                FROM points GROUP BY ALL HAVING count(*) = 12"""
    return {entity: np.array(profile) for entity, profile in query(folder, sql)}


def get_reference_rows(folder: str, name: str) -> list[tuple]:
    return database(folder).sql(load_statement(name)).fetchall()


def get_reference_columns(folder: str, name: str) -> list[tuple[str, str]]:
    relation = database(folder).sql(load_statement(name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, types))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows, expected = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_shuffle_rows_written(node) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffle_rows_written(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffle_rows_written(node.plan())
    children = node.children()
    child_total = sum(
        _count_shuffle_rows_written(children.apply(index))
        for index in range(children.size())
    )
    if node_type == "ShuffleExchangeExec":
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    return _count_shuffle_rows_written(df._jdf.queryExecution().executedPlan())

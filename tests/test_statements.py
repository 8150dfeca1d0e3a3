"""Check that every deterministic analysis matches its reference SQL query."""

from __future__ import annotations

import pytest

from seasonvar.plans import get_analyses
from seasonvar.plans.sql import list_sql_analyses
from tests.helpers import assert_same_rows, get_reference_columns, get_reference_rows


@pytest.mark.parametrize("name", list_sql_analyses())
def test_analysis_matches_reference_sql(spark, folder, name):
    result_df = get_analyses()[name](spark, folder)
    assert result_df.dtypes == get_reference_columns(folder, name)
    assert_same_rows(result_df, get_reference_rows(folder, name))


@pytest.mark.parametrize(
    "name",
    [
        "csv_line_audit",
        "monthly_stats_refresh",
        "namesake_towns",
        "repeated_observations",
        "similar_town_months",
        "town_identity_groups",
        "variability_population_as_of",
    ],
)
def test_analysis_matches_reference_sql_with_broadcast_disabled(
    spark, configure, awkward_folder, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        get_analyses()[name](spark, awkward_folder),
        get_reference_rows(awkward_folder, name),
    )


@pytest.mark.parametrize("name", list_sql_analyses())
def test_analysis_handles_empty_tables(spark, empty_folder, name):
    assert_same_rows(
        get_analyses()[name](spark, empty_folder),
        get_reference_rows(empty_folder, name),
    )

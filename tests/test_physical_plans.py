"""Physical plan checks for scalability problems that small datasets would not reveal."""

from __future__ import annotations

import re

import pytest

from seasonvar import workspace
from seasonvar.plans import get_analyses, climate, core, quality, variability
from tests.helpers import get_physical_plan

SINGLE_PASS_TRANSFORMS = [
    core.monthly_temperature_stats,
    core.interannual_variability,
    quality.census_code_conflicts,
    quality.unmatched_town_codes,
    quality.stage_row_counts,
    quality.sparse_town_months,
    variability.variability_by_code,
    variability.variability_by_threshold,
    variability.variability_all_measures,
    variability.repaired_variability,
    variability.influential_years,
    variability.variability_by_region,
    variability.rolling_variability,
    variability.most_variable_towns,
    variability.town_variability_profiles,
    variability.variability_population_as_of,
    climate.monthly_anomalies,
    climate.warming_trend,
    climate.population_weighted_temperature,
    climate.temperature_rollup,
]


@pytest.mark.parametrize("analysis", SINGLE_PASS_TRANSFORMS)
def test_readings_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, configure, awkward_folder, analysis
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(analysis(spark, awkward_folder))
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan)
    lines = plan.splitlines()
    (scan_index,) = [
        index for index, line in enumerate(lines) if "weather_obs.parquet" in line
    ]
    assert "remark" not in lines[scan_index] and "station_id" not in lines[scan_index]
    downstream_ops = [
        re.search(r"\w+", line)[0] for line in reversed(lines[:scan_index])
    ]
    assert (
        next(op for op in downstream_ops if op not in ("Filter", "Project"))
        == "HashAggregate"
    )


def test_name_filter_is_pushed_down_to_scan(spark, awkward_folder):
    plan = get_physical_plan(core.clean_observations(spark, awkward_folder))
    assert (
        "PushedFilters: [IsNotNull(communes__name_)]" in plan and "Exchange" not in plan
    )


def test_ranking_applies_partial_window_group_limit_before_shuffle(
    spark, awkward_folder
):
    plan = get_physical_plan(variability.most_variable_towns(spark, awkward_folder))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_scratch_and_checkpoint_paths_use_configured_directory(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_CONF_KEY)
    assert workspace.new_scratch_path(spark, "test").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_every_analysis_has_docstring():
    assert all(analysis.__doc__ for analysis in get_analyses().values())

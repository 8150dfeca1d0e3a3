"""Test that each CLI command, run on user-supplied paths, matches its corresponding analysis."""

from __future__ import annotations

import pytest

from seasonvar import cli
from seasonvar.plans import get_analyses
from seasonvar.plans.tables import Tables
from tests.helpers import assert_same_rows, query, get_reference_rows


@pytest.fixture
def tables(spark, awkward_folder) -> Tables:
    return Tables(spark, awkward_folder)


@pytest.fixture
def output_of(spark, tmp_path):
    def run_command(*args: str):
        cli.main([*args, "--output", f"{tmp_path}/output"])
        return spark.read.parquet(f"{tmp_path}/output.parquet")

    return run_command


def test_list_prints_all_analyses(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_analyses()
    )


def test_run_writes_or_prints_analysis_result(tables, output_of, capsys):
    result_df = output_of("run", "clean_census", tables.folder)
    assert_same_rows(result_df, get_reference_rows(tables.folder, "clean_census"))
    cli.main(["run", "stage_row_counts", tables.folder])
    assert "large_town" in capsys.readouterr().out


def test_quarantine_and_sample_write_to_given_paths(spark, tables, tmp_path):
    weather = tables.stem("weather_obs")
    cli.main(["quarantine", weather, f"{tmp_path}/accepted", f"{tmp_path}/rejected"])
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert_same_rows(
        rejected_df, get_reference_rows(tables.folder, "observation_quarantine")
    )
    cli.main(["sample", weather, f"{tmp_path}/sample", "--share", "1"])
    ((expected_count,),) = query(tables.folder, "SELECT count(*) FROM named")
    assert spark.read.parquet(f"{tmp_path}/sample.parquet").count() == expected_count


def test_correct_and_revise_are_idempotent(tables, output_of, tmp_path):
    weather = tables.stem("weather_obs")
    census = tables.stem("census_towns")
    feed = tables.path("weather_feed")
    revisions = tables.path("census_revisions")
    for _ in range(2):
        monthly_df = output_of("correct", weather, census, feed, f"{tmp_path}/monthly")
        expected = get_reference_rows(tables.folder, "monthly_stats_refresh")
        assert_same_rows(monthly_df.drop("readings"), expected)
        revised_df = output_of("revise", census, revisions, f"{tmp_path}/census")
        assert_same_rows(revised_df, get_reference_rows(tables.folder, "census_upsert"))


@pytest.mark.parametrize(
    "stream, analysis",
    [
        ("feed", "stream_enriched_feed"),
        ("alerts", "stream_record_alerts"),
        ("corrected", "stream_corrected_monthly_stats"),
    ],
)
def test_watch_processes_available_files(tables, output_of, tmp_path, stream, analysis):
    tables.read("weather_feed").write.parquet(f"{tmp_path}/landing")
    options = [
        "--census",
        tables.stem("census_towns"),
        "--weather",
        tables.stem("weather_obs"),
    ]
    result_df = output_of(
        "watch", stream, f"{tmp_path}/landing", f"{tmp_path}/store", *options
    )
    assert_same_rows(result_df, get_reference_rows(tables.folder, analysis))


def test_watch_clusters_on_csv_matches_batch_job(spark, tables, output_of, tmp_path):
    landing = f"{tables.restore('weather_csv')}.csv"
    census = tables.restore("census_csv")
    options = ["--census", census, "--format", "csv"]
    stream_df = output_of("watch", "clusters", landing, f"{tmp_path}/store", *options)
    batch_df = get_analyses()["town_month_clusters_csv"](spark, tables.folder)
    assert_same_rows(
        stream_df.drop("prediction"), batch_df.drop("prediction").collect()
    )


@pytest.mark.parametrize(
    "arguments, problem",
    [
        (["watch", "monthly", "{folder}/landing", "{folder}/store"], "needs --census"),
        (["watch", "readings", "{folder}", "{folder}/store"], "overlaps"),
        (["sample", "{folder}/weather", "{folder}/weather"], "overlaps"),
        (
            ["quarantine", "{folder}/weather", "{folder}/out", "{folder}/out"],
            "overlaps",
        ),
        (
            ["cluster", "{folder}/a", "{folder}/b", "{folder}/c", "--reuse-model"],
            "its path",
        ),
    ],
)
def test_invalid_arguments_fail_before_writing_output(
    spark, tmp_path, capsys, arguments, problem
):
    with pytest.raises(SystemExit):
        cli.main([argument.format(folder=tmp_path) for argument in arguments])
    assert problem in capsys.readouterr().err and not list(tmp_path.iterdir())

"""Tests for the file-based jobs, using a dataset small enough to verify by hand."""

from __future__ import annotations

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import StorageLevel

from seasonvar import cli
from seasonvar.jobs import cluster, convert
from seasonvar.jobs.cluster import (
    ClusterJob,
    InsufficientHistoryError,
    convert_and_cluster,
    run_cluster_job,
)
from seasonvar.jobs.convert import convert_csv
from seasonvar.jobs.quarantine import quarantine
from seasonvar.operators.cleaning import ColumnNameCollisionError
from seasonvar.operators.clustering import ClusterModel, EmptyTrainingSetError
from seasonvar.plans import steps
from seasonvar.plans.exports import sanitized_column_names
from seasonvar.sources.export_reader import read_csv
from seasonvar.sources.exports import restore_files
from seasonvar.sources.files import OverlappingPathsError
from seasonvar.sources.layout import WEATHER_FIELDS
from seasonvar.streaming.ingest import ExportIngest
from seasonvar.streaming.sources import watch_exports
from seasonvar.workspace import STORAGE_LEVELS, pinned
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, query

# The towns and their readings are synthetic test data.
WEATHER_CSV = """\
Température;Date;communes (name);communes (code)
10.9;2018-01-10T06:00:00+01:00;Alpha;01001
20.2;2018-01-31T23:00:00-05:00;Alpha;01001
12.5;2019-01-01T00:00:00+01:00;Alpha;01001
26;2019-01-20;Alpha;01001
14.99;2020-01-05;Alpha;01001
32.1;2020-01-06;Alpha;01001
n/a;2020-01-07;Alpha;01001
5;31/01/2018;Alpha;01001
99;2018-01-10;;01001
7;2018-01-10;Beta;02002
8;2018-01-10;Gamma;2A004
9;2018-01-10;Delta;04004
-3.9;2018-02-10;Twin;05005
3.9;2019-02-10;Twin;06006
11;2018-03-10;Solo;07007
"""
CENSUS_CSV = """\
CODGEO;Population
1001;1000
02002;999
2A004;5000
05005;2000
06006;3000.7
07007;4000
"""
EXPECTED_ALPHA_ROW = ("Alpha", 1, 4.0, 2.0, 6.0, 0)
EXPECTED_TWIN_ROW = ("Twin", 2, 18**0.5, 18**0.5, 18**0.5, 1)


@pytest.fixture
def job(tmp_path) -> ClusterJob:
    (tmp_path / "weather.csv").write_text(WEATHER_CSV, encoding="utf-8")
    (tmp_path / "census.csv").write_text(CENSUS_CSV, encoding="utf-8")
    return ClusterJob(
        f"{tmp_path}/weather", f"{tmp_path}/census", f"{tmp_path}/result", "csv"
    )


def read_csv_rows(directory: str) -> list[list[str]]:
    part_files = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.reader(path.read_text("utf-8").splitlines())
    ]


def get_cached_storage_levels(spark) -> list[StorageLevel]:
    levels = [
        rdd.getStorageLevel()
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
    ]
    return [
        StorageLevel(level.useDisk(), level.useMemory(), False, level.deserialized())
        for level in levels
    ]


def get_compression_codecs(directory: str) -> set[str]:
    footers = [pq.read_metadata(path) for path in Path(directory).glob("*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reads_semicolon_delimited_and_writes_comma_delimited_csv(
    spark, configure, job, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    assert_same_rows(
        run_cluster_job(spark, job), [EXPECTED_ALPHA_ROW, EXPECTED_TWIN_ROW]
    )
    rows = read_csv_rows(f"{job.output}.csv")
    assert rows[0] == ["entity", "month", "std_avg", "std_min", "std_max", "prediction"]
    assert ["Alpha", "1", "4.0", "2.0", "6.0", "0"] in rows


def test_conversion_preserves_result_and_writes_uncompressed_parquet(
    spark, job, tmp_path
):
    assert_same_rows(
        convert_and_cluster(spark, job, f"{tmp_path}/converted"),
        [EXPECTED_ALPHA_ROW, EXPECTED_TWIN_ROW],
    )
    weather_df = spark.read.parquet(f"{tmp_path}/converted/weather.parquet")
    expected_columns = ["Température", "Date", "communes__name_", "communes__code_"]
    assert weather_df.dtypes == [(name, "string") for name in expected_columns]
    assert get_compression_codecs(f"{tmp_path}/converted/weather.parquet") == {
        "UNCOMPRESSED"
    }
    assert get_compression_codecs(f"{job.output}.parquet") == {"UNCOMPRESSED"}


@pytest.mark.parametrize("level", [*STORAGE_LEVELS, None])
def test_storage_level_does_not_change_result_or_leak_cache(spark, job, level):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert_same_rows(
        run_cluster_job(spark, replace(job, storage_level=level)),
        [EXPECTED_ALPHA_ROW, EXPECTED_TWIN_ROW],
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize("level", STORAGE_LEVELS)
def test_fit_and_predict_share_one_cached_scan(spark, job, monkeypatch, level):
    original_fit = cluster.fit_clusters
    observed_levels = []

    def fit_and_truncate_input(features_df, settings):
        model = original_fit(features_df, settings)
        observed_levels.extend(get_cached_storage_levels(spark))
        # Truncate the input to its header so that a second scan would return no rows.
        Path(f"{job.weather}.csv").write_text(
            WEATHER_CSV.splitlines()[0], encoding="utf-8"
        )
        return model

    monkeypatch.setattr(cluster, "fit_clusters", fit_and_truncate_input)
    assert_same_rows(
        run_cluster_job(spark, replace(job, storage_level=level)),
        [EXPECTED_ALPHA_ROW, EXPECTED_TWIN_ROW],
    )
    assert getattr(StorageLevel, level) in observed_levels


@pytest.mark.parametrize("level", STORAGE_LEVELS)
def test_cached_features_use_requested_storage_level(
    spark, awkward_folder, monkeypatch, level
):
    observed_levels = []
    monkeypatch.setattr(
        steps,
        "pinned",
        lambda df: observed_levels.append(df.storageLevel) or pinned(df),
    )
    assert steps.cached_features(spark, awkward_folder, level).count() > 0
    assert observed_levels == [getattr(StorageLevel, level)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_yield_one_row_each_in_batch_and_streaming(
    spark, tmp_path, line_end
):
    header = ";".join(WEATHER_FIELDS)
    landing_dir = tmp_path / "landing"
    # Deliberately malformed lines, each mapped to its expected leading fields.
    cases = {
        "1;2018-01-01;Al\rpha;01001;280": [
            "1",
            "2018-01-01",
            "Al\rpha",
            "01001",
            "280",
        ],
        "\x01": ["\x01"],
        "\x1a": ["\x1a"],
        "2;;Wide" + ";x" * 21_000: ["2", None, "Wide", *"x" * 10],
        '\x00;"";"Semi;colon"': ["\x00", None, "Semi;colon"],
        header: list(WEATHER_FIELDS),
    }
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        line_end.join([header, " \t", *cases, "", header]).encode()
    )
    expected = [
        (*fields, *[None] * (13 - len(fields)))
        for fields in [*cases.values(), cases[header]]
    ]
    assert read_csv(spark, str(landing_dir)).columns == list(WEATHER_FIELDS)
    assert_same_rows(read_csv(spark, str(landing_dir)), expected)
    ingested_df = ExportIngest(spark, f"{tmp_path}/job").catch_up(
        watch_exports(spark, str(landing_dir))
    )
    assert_same_rows(
        ingested_df.select("entity", "code"), [row[2:4] for row in expected if row[2]]
    )


def test_small_result_is_written_as_single_file(spark, configure, job):
    configure("spark.sql.shuffle.partitions", "50")
    run_cluster_job(spark, job)
    assert len(list(Path(f"{job.output}.csv").glob("*.csv"))) == 1


@pytest.mark.parametrize(
    "setting", [{"storage_level": "TAPE"}, {"file_format": "json"}]
)
def test_unknown_settings_are_rejected_on_construction(job, setting):
    with pytest.raises(ValueError, match="Unknown"):
        replace(job, **setting)


def test_rerun_overwrites_output_but_failed_run_preserves_it(spark, job):
    job = replace(job, output_format="parquet")
    run_cluster_job(spark, job)
    run_cluster_job(spark, replace(job, threshold=1001))
    with pytest.raises(InsufficientHistoryError, match="fewer than two years"):
        run_cluster_job(spark, replace(job, strict=True))
    with pytest.raises(EmptyTrainingSetError):
        run_cluster_job(spark, replace(job, threshold=10**6))
    assert_same_rows(
        spark.read.parquet(f"{job.output}.parquet"), [(*EXPECTED_TWIN_ROW[:5], 0)]
    )


def test_overlapping_input_and_output_paths_are_rejected(spark, job, tmp_path):
    for overrides in ({"output": job.weather}, {"model_path": str(tmp_path)}):
        with pytest.raises(OverlappingPathsError):
            run_cluster_job(spark, replace(job, **overrides))
    for source, target in (f"{job.weather}.csv", tmp_path), (
        tmp_path,
        tmp_path / "inside",
    ):
        with pytest.raises(OverlappingPathsError):
            convert_csv(spark, str(source), f"file://{target}/")
    assert Path(f"{job.weather}.csv").read_text("utf-8") == WEATHER_CSV


def test_restart_reruns_only_incomplete_or_stale_conversions(
    spark, job, tmp_path, monkeypatch
):
    converted_files = []
    interrupt_after = {"census.csv"}

    def convert_csv_spy(session, source, target):
        converted_files.append(Path(source).name)
        convert_csv(session, source, target)
        if converted_files[-1] in interrupt_after:
            interrupt_after.clear()
            raise KeyboardInterrupt

    monkeypatch.setattr(convert, "convert_csv", convert_csv_spy)
    with pytest.raises(KeyboardInterrupt):
        convert_and_cluster(spark, job, f"{tmp_path}/converted")
    assert_same_rows(
        convert_and_cluster(spark, job, f"{tmp_path}/converted"),
        [EXPECTED_ALPHA_ROW, EXPECTED_TWIN_ROW],
    )
    assert converted_files == ["weather.csv", "census.csv", "census.csv"]

    Path(f"{job.census}.csv").write_text("CODGEO;Population\n1001;1000\n")
    assert_same_rows(
        convert_and_cluster(spark, job, f"{tmp_path}/converted"), [EXPECTED_ALPHA_ROW]
    )
    assert converted_files[3:] == ["census.csv"]


def test_column_name_collision_fails_conversion_before_writing(spark, job, tmp_path):
    convert_csv(spark, f"{job.census}.csv", f"{tmp_path}/target")
    (tmp_path / "colliding.csv").write_text("a b;A_b\n1;2\n")
    with pytest.raises(ColumnNameCollisionError):
        convert_csv(spark, f"{tmp_path}/colliding.csv", f"{tmp_path}/target")
    assert spark.read.parquet(f"{tmp_path}/target").count() == 6


def test_header_check_detects_column_name_collisions(spark, tmp_path):
    lines = [(1, 1, 'a b;"A;b";;É=é;É=É;'), (2, 1, "a b"), (3, 2, "no header")]
    write_table(tmp_path, "weather_csv", lines)
    write_table(tmp_path, "census_csv", [(1, 1, " ")])
    expected = [
        (1, 1, "a b", "a_b", True),
        (1, 2, "A;b", "A_b", True),
        (1, 3, None, None, False),
        (1, 4, "É=é", "É_é", False),
        (1, 5, "É=É", "É_É", False),
        (1, 6, None, None, False),
        (2, 1, "a b", "a_b", False),
    ]
    assert_same_rows(
        sanitized_column_names(spark, str(tmp_path)).drop("source"), expected
    )


def test_exports_with_different_column_orders_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a;b\n1;2\n")
    (tmp_path / "other.csv").write_text("b;a\n2;1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_large_export_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines = [
        (1, 1, "n;text"),
        *[(1, line_no, f"{line_no};x") for line_no in range(2, 26)],
    ]
    lines_df = spark.createDataFrame(
        lines[::-1], "file_id bigint, line_no bigint, line_text string"
    )
    restore_files(lines_df, f"{tmp_path}/export", ["unused"], lines_per_part=10)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("*.txt"))]
    assert [part[0] for part in parts] == ["n;text"] * 3
    assert [line for part in parts for line in part[1:]] == [
        text for _, _, text in lines[1:]
    ]


def test_quarantine_accepts_valid_rows_and_overwrites_both_outputs(
    spark, awkward_folder, tmp_path
):
    raw_df = spark.read.parquet(f"{awkward_folder}/weather_obs.parquet")
    for df in raw_df.limit(50), raw_df:
        quarantine(df, f"{tmp_path}/accepted", f"{tmp_path}/rejected")
    valid_rows = query(
        awkward_folder,
        """SELECT station_id, day, entity, code, reading, year, month FROM named
           WHERE day IS NOT NULL AND town IS NOT NULL AND reading IS NOT NULL""",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/accepted"), valid_rows)
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == raw_df.count() - len(
        valid_rows
    )


def test_cli_converts_clusters_and_saves_model(spark, job, tmp_path):
    for stem in job.weather, job.census:
        cli.main(["convert", f"{stem}.csv", f"{stem}.parquet"])
    options = ["--k", "2", "--storage-level", "NONE", "--model", f"{tmp_path}/model"]
    cli.main(["cluster", job.weather, job.census, job.output, *options])
    assert_same_rows(
        spark.read.parquet(f"{job.output}.parquet"),
        [EXPECTED_ALPHA_ROW, EXPECTED_TWIN_ROW],
    )
    assert len(ClusterModel.load(spark, f"{tmp_path}/model").centres) == 2

    rerun_options = ["--threshold", "1001", "--reuse-model"]
    cli.main(["cluster", job.weather, job.census, job.output, *options, *rerun_options])
    assert_same_rows(spark.read.parquet(f"{job.output}.parquet"), [EXPECTED_TWIN_ROW])


def test_cli_reports_error_without_traceback(spark, job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "cluster",
                job.weather,
                job.census,
                job.output,
                "--format",
                "csv",
                "--strict",
            ]
        )
    assert (
        exc_info.value.code == 1 and "fewer than two years" in capsys.readouterr().err
    )

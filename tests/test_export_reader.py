"""Test that CSV exports yield one row per data line in one scan. Malformed lines are synthetic."""

from __future__ import annotations

import gzip
import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from seasonvar.jobs import cluster, convert
from seasonvar.jobs.cluster import ClusterJob, run_cluster_job
from seasonvar.sources.datasets import read_dataset
from seasonvar.sources.export_reader import read_csv
from seasonvar.streaming.sources import watch_exports
from tests.helpers import assert_same_rows, get_physical_plan

HEADER = "a;b;c"
MALFORMED_LINES = {
    "1;x\ra;b;c": ("1", "x\ra", "b"),
    "a;b;c\rz": ("a", "b", "c\rz"),
    "a;b;c": ("a", "b", "c"),
    "A;B;C": ("A", "B", "C"),
    "\x01": ("\x01", None, None),
    ';"";"x;y";surplus': (None, None, "x;y"),
}


def count_scans(plan: str) -> int:
    return len(re.findall(r"FileScan|BatchScan", plan))


def run_export_stream(spark, landing, output_dir):
    """Stream the files under ``landing`` and return the output and the last micro-batch's plan."""
    stream_df = watch_exports(
        spark, str(landing), {name: name for name in HEADER.split(";")}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start(f"{output_dir}/rows", "parquet")
    query.awaitTermination()
    return spark.read.parquet(f"{output_dir}/rows"), query._jsq.explainInternal(False)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "export.csv").mkdir()
    return tmp_path / "export.csv"


@pytest.fixture(params=["\n", "\r\n"])
def damaged(request, landing):
    (landing / "damaged").write_bytes(
        request.param.join([HEADER, *MALFORMED_LINES]).encode()
    )
    return landing


def test_batch_read_returns_one_row_per_line_in_single_jvm_scan(spark, damaged):
    df = read_csv(spark, str(damaged))
    assert_same_rows(df, list(MALFORMED_LINES.values()))
    assert count_scans(get_physical_plan(df)) == 1
    assert not re.search("Exchange|Python|Union", get_physical_plan(df))


def test_stream_read_returns_one_row_per_line_in_single_scan(spark, damaged, tmp_path):
    df, plan = run_export_stream(spark, damaged, tmp_path)
    assert_same_rows(df, list(MALFORMED_LINES.values()))
    assert count_scans(plan) == 1 and "Exchange" not in plan


def test_convert_csv_preserves_rows_without_shuffle(
    spark, damaged, tmp_path, monkeypatch
):
    original_write, plans = convert.write_parquet, []
    monkeypatch.setattr(
        convert,
        "write_parquet",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    convert.convert_csv(spark, str(damaged), f"{tmp_path}/export.parquet")
    assert [(count_scans(plan), "Exchange" in plan) for plan in plans] == [(1, False)]
    for file_format in "csv", "parquet":
        df = read_dataset(spark, f"{tmp_path}/export", file_format)
        assert_same_rows(df, list(MALFORMED_LINES.values()))


def test_cluster_job_scans_each_export_once(spark, configure, tmp_path, monkeypatch):
    configure("spark.sql.maxMetadataStringLength", "1000")
    readings = [f"{280 + year};201{year}-01-01;Alpha;1" for year in range(3)]
    header = "Température;Date;communes (name);communes (code)"
    (tmp_path / "weather.csv").write_text(
        "\n".join([header, *readings]), encoding="utf-8"
    )
    (tmp_path / "census.csv").write_text("CODGEO;Population\n1;1000")
    original_persisted, plans = cluster.persisted, []

    def capture_plan(features_df, storage_level):
        plans.append(get_physical_plan(features_df))
        return original_persisted(features_df, storage_level)

    monkeypatch.setattr(cluster, "persisted", capture_plan)
    base_paths = [f"{tmp_path}/{name}" for name in ("weather", "census", "result")]
    result_df = run_cluster_job(spark, ClusterJob(*base_paths, "csv"))
    assert_same_rows(result_df, [("Alpha", 1, 1.0, 1.0, 1.0, 0)])
    (plan,) = plans
    assert (
        count_scans(plan),
        plan.count("/weather.csv"),
        plan.count("/census.csv"),
    ) == (2, 1, 1)


@pytest.mark.parametrize("split_bytes", ["97", "128MB"])
def test_drops_only_leading_header_regardless_of_partitioning_or_compression(
    spark, configure, landing, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", "64")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng, expected = random.Random(1), []
    for file_index, num_lines in enumerate([0, 0, 1, 1, 2, 3, 5, 8, 40, 300]):
        lines = rng.choices([*MALFORMED_LINES, HEADER, HEADER, "", " "], k=num_lines)
        content = "\n".join(
            [rng.choice(["", "\ufeff", " \n"]) + HEADER, *lines]
        ).encode()
        is_compressed = file_index % 4 == 0
        (landing / f"{file_index}{'.gz' * is_compressed}").write_bytes(
            gzip.compress(content) if is_compressed else content
        )
        expected += [MALFORMED_LINES[line] for line in lines if line in MALFORMED_LINES]
    (landing / "empty").touch()
    df = read_csv(spark, str(landing))
    assert_same_rows(df, expected)
    assert_same_rows(
        df.coalesce(1).filter("a = '1'"), [row for row in expected if row[0] == "1"]
    )
    assert_same_rows(run_export_stream(spark, landing, tmp_path)[0], expected)


def test_read_csv_uses_caller_session_without_changing_config(spark, damaged):
    original_conf = spark.conf.getAll
    assert (
        read_csv(spark, str(damaged))._jdf.sparkSession().equals(spark._jsparkSession)
    )
    assert spark.conf.getAll == original_conf


def test_header_mismatch_fails_batch_and_stream_with_file_name(
    spark, landing, tmp_path
):
    (landing / "good").write_text(f"{HEADER}\n1;2;3\n4;5;6\n")
    (landing / "swapped").write_text("c;b;a\n3;2;1\n")
    with pytest.raises(Exception, match="swapped: expected a;b;c but found c;b;a"):
        read_csv(spark, str(landing)).count()
    with pytest.raises(
        StreamingQueryException, match="swapped: expected a;b;c but found c;b;a"
    ):
        run_export_stream(spark, landing, tmp_path)


def test_header_is_parsed_like_data_lines(spark, landing):
    (landing / "odd").write_bytes(b'"a;b";;c\rd\n1;2;3')
    assert read_csv(spark, str(landing)).columns == ["a;b", "_c1", "c\rd"]

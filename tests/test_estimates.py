"""Test the error bounds of approximate aggregations and the guarantees of random sampling."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from seasonvar.jobs.cluster import ClusterJob, run_cluster_job
from seasonvar.jobs.sample import sample_towns, write_town_sample
from seasonvar.plans.climate import PERCENTILES, approx_temperature_percentiles
from seasonvar.plans.exports import town_sample
from seasonvar.plans.quality import approx_monthly_coverage
from tests.helpers import assert_same_rows, query


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    exact_rows = query(
        folder,
        """SELECT entity, month, list_sort(list(decimal_number(temperature))) FROM named
           WHERE day IS NOT NULL AND reading IS NOT NULL GROUP BY ALL""",
    )
    temperatures = {(entity, month): values for entity, month, values in exact_rows}
    rows = approx_temperature_percentiles(spark, folder).collect()
    assert len(rows) == len(temperatures)
    for row in rows:
        values = temperatures[row.entity, row.month]
        assert row.readings == len(values) and row.p05 <= row.p50 <= row.p95
        for name, quantile in PERCENTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_coverage_is_close_to_exact_counts(spark, folder):
    exact_counts = query(
        folder,
        """SELECT year, month, count(*), count(DISTINCT station_id), count(DISTINCT entity)
           FROM typed WHERE day IS NOT NULL GROUP BY year, ROLLUP (month)""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_monthly_coverage(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for year, month, row_count, station_count, town_count in exact_counts:
        assert estimates[year, month][0] == row_count
        assert estimates[year, month][1:] == pytest.approx(
            (station_count, town_count), rel=0.02
        )


def test_sample_keeps_all_rows_for_ten_percent_of_towns(spark, folder):
    exact_counts = dict(
        query(folder, "SELECT entity, count(*) FROM named GROUP BY ALL")
    )
    sampled_counts = dict(town_sample(spark, folder).collect())
    assert len(sampled_counts) == round(len(exact_counts) / 10)
    assert sampled_counts.items() <= exact_counts.items()


def test_sample_depends_only_on_seed_and_town_names(spark, sample_folder):
    raw_df = spark.read.parquet(f"{sample_folder}/weather_obs.parquet")

    def sample_names(df, **options):
        return set(
            sample_towns(df, **options).select("communes__name_").distinct().collect()
        )

    assert sample_names(raw_df) == sample_names(
        raw_df.dropDuplicates(["communes__name_"]).repartition(5)
    )
    assert sample_names(raw_df) != sample_names(raw_df, seed=2)
    assert len(sample_names(raw_df, share=1e-6)) == 1


def test_cluster_job_reads_written_sample(spark, sample_folder, tmp_path):
    raw_df = spark.read.parquet(f"{sample_folder}/weather_obs.parquet")
    write_town_sample(raw_df, f"{tmp_path}/sample", share=0.3)
    sample_df = spark.read.parquet(f"{tmp_path}/sample.parquet")
    expected_df = raw_df.join(sample_df, "communes__name_", "semi").select(
        *raw_df.columns
    )
    assert_same_rows(sample_df, expected_df.collect())
    job = ClusterJob(
        f"{tmp_path}/sample", f"{sample_folder}/census_towns", f"{tmp_path}/clusters"
    )
    assert run_cluster_job(spark, job).count() > 0


@pytest.mark.parametrize(
    "analysis", [approx_temperature_percentiles, approx_monthly_coverage, town_sample]
)
def test_empty_input_returns_no_rows(spark, empty_folder, analysis):
    assert analysis(spark, empty_folder).collect() == []

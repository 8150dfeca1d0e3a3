"""The command line. Spark's own settings come from ``spark-submit`` or ``spark-defaults.conf``.

A *stem* is a path without its ``.parquet`` or ``.csv``.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seasonvar.jobs.census_store import CensusStore
from seasonvar.jobs.cluster import ClusterJob, convert_and_cluster, run_cluster_job
from seasonvar.jobs.convert import convert_csv
from seasonvar.jobs.corrections import CorrectedStatistics
from seasonvar.jobs.quarantine import quarantine
from seasonvar.jobs.sample import write_town_sample
from seasonvar.operators.census import POPULATION_THRESHOLD, large_town_statistics
from seasonvar.operators.cleaning import clean_census
from seasonvar.operators.clustering import KMeansSettings
from seasonvar.plans import get_analyses
from seasonvar.sources.datasets import (
    FORMATS,
    dataset_path,
    read_census,
    read_weather,
    write_dataset,
)
from seasonvar.sources.files import require_disjoint_paths
from seasonvar.streaming.ingest import EnrichedFeed, ExportIngest, RecordAlerts
from seasonvar.streaming.sources import watch_deliveries, watch_exports
from seasonvar.streaming.statistics import (
    LiveClusters,
    LiveCorrectedStatistics,
    LiveMonthlyStatistics,
    LiveVariability,
)
from seasonvar.workspace import STORAGE_LEVELS

_NO_CACHE = "NONE"

# Each stream's job, what arrives for it, and the option that names its fixed table.
_STREAMING_JOBS = {
    "readings": (ExportIngest, watch_exports, None),
    "monthly": (LiveMonthlyStatistics, watch_exports, "census"),
    "variability": (LiveVariability, watch_exports, "census"),
    "clusters": (LiveClusters, watch_exports, "census"),
    "feed": (EnrichedFeed, watch_deliveries, "census"),
    "alerts": (RecordAlerts, watch_deliveries, "weather"),
    "corrected": (LiveCorrectedStatistics, watch_deliveries, None),
}


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("seasonvar").getOrCreate()


def _load_weather(arguments: Namespace) -> DataFrame:
    return read_weather(_get_spark_session(), arguments.weather, arguments.format)


def _load_census(arguments: Namespace) -> DataFrame:
    return read_census(_get_spark_session(), arguments.census, arguments.format)


def _write_result(result: DataFrame, arguments: Namespace, *inputs: str) -> None:
    if arguments.output is None:
        result.show(truncate=40)
        return
    require_disjoint_paths(
        _get_spark_session(),
        dataset_path(arguments.output, arguments.output_format),
        *inputs,
    )
    write_dataset(result, arguments.output, arguments.output_format)


def _cluster(arguments: Namespace) -> None:
    job = ClusterJob(
        weather=arguments.weather,
        census=arguments.census,
        output=arguments.output,
        file_format=arguments.format,
        output_format=arguments.output_format,
        threshold=arguments.threshold,
        kmeans=KMeansSettings(k=arguments.k, seed=arguments.seed),
        storage_level=(
            None if arguments.storage_level == _NO_CACHE else arguments.storage_level
        ),
        strict=arguments.strict,
        model_path=arguments.model,
        reuse_model=arguments.reuse_model,
    )
    if arguments.convert_to:
        convert_and_cluster(_get_spark_session(), job, arguments.convert_to)
    else:
        run_cluster_job(_get_spark_session(), job)


def _convert(arguments: Namespace) -> None:
    convert_csv(_get_spark_session(), arguments.source, arguments.target)


def _quarantine(arguments: Namespace) -> None:
    weather = dataset_path(arguments.weather, arguments.format)
    require_disjoint_paths(
        _get_spark_session(), arguments.accepted, weather, arguments.rejected
    )
    require_disjoint_paths(_get_spark_session(), arguments.rejected, weather)
    quarantine(_load_weather(arguments), arguments.accepted, arguments.rejected)


def _sample(arguments: Namespace) -> None:
    weather = dataset_path(arguments.weather, arguments.format)
    require_disjoint_paths(
        _get_spark_session(), dataset_path(arguments.output, "parquet"), weather
    )
    write_town_sample(
        _load_weather(arguments), arguments.output, arguments.share, arguments.seed
    )


def _correct(arguments: Namespace) -> None:
    statistics = partial(
        large_town_statistics, census=clean_census(_load_census(arguments))
    )
    store = CorrectedStatistics(_get_spark_session(), arguments.store, statistics)
    store.load(_load_weather(arguments))
    store.apply(_get_spark_session().read.parquet(arguments.deliveries))
    _write_result(store.read(), arguments, arguments.store, arguments.deliveries)


def _revise(arguments: Namespace) -> None:
    store = CensusStore(_get_spark_session(), arguments.store)
    store.load(_load_census(arguments))
    store.merge(_get_spark_session().read.parquet(arguments.revisions))
    _write_result(store.read(), arguments, arguments.store, arguments.revisions)


def _watch(arguments: Namespace) -> None:
    job_class, watch, option = _STREAMING_JOBS[arguments.stream]
    if option and getattr(arguments, option) is None:
        raise ValueError(f"The stream {arguments.stream!r} needs --{option}.")
    require_disjoint_paths(_get_spark_session(), arguments.store, arguments.landing)
    if option == "census":
        job = job_class(
            _get_spark_session(), arguments.store, clean_census(_load_census(arguments))
        )
    elif option == "weather":
        job = job_class(_get_spark_session(), arguments.store, _load_weather(arguments))
    else:
        job = job_class(_get_spark_session(), arguments.store)
    stream = watch(_get_spark_session(), arguments.landing)
    if arguments.every:
        job.start(stream, arguments.every).awaitTermination()
    else:
        _write_result(
            job.catch_up(stream), arguments, arguments.store, arguments.landing
        )


def _run(arguments: Namespace) -> None:
    result = get_analyses()[arguments.name](_get_spark_session(), arguments.tables)
    _write_result(result, arguments, arguments.tables)


def _list(_: Namespace) -> None:
    for name, analysis in get_analyses().items():
        print(f"{name:33}{analysis.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="seasonvar",
        description="Year-to-year variability of weather readings, by town.",
        epilog="A stem is a path without its .parquet or .csv. Outputs are replaced.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    reads = ArgumentParser(add_help=False)
    reads.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of weather and census"
    )
    reports = ArgumentParser(add_help=False)
    reports.add_argument(
        "--output", metavar="STEM", help="default: show the first rows"
    )
    reports.add_argument("--output-format", choices=FORMATS, default="parquet")

    def command(action: Callable, purpose: str, *parents: ArgumentParser) -> Callable:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(action=action)
        return added.add_argument

    add = command(_cluster, "cluster town-months by their variability", reads)
    add("weather", help="stem of the readings")
    add("census", help="stem of the census")
    add("output", help="stem of the result")
    add(
        "--convert-to",
        metavar="FOLDER",
        help="the inputs are CSV: convert them there first",
    )
    add("--output-format", choices=FORMATS, help="default: that of the inputs")
    add(
        "--threshold",
        type=float,
        default=POPULATION_THRESHOLD,
        help="least population of a town",
    )
    add("--k", type=int, default=KMeansSettings.k, help="number of clusters")
    add("--seed", type=int, default=KMeansSettings.seed)
    add(
        "--storage-level",
        choices=[*STORAGE_LEVELS, _NO_CACHE],
        default=ClusterJob.storage_level,
    )
    add(
        "--strict",
        action="store_true",
        help="stop on a town-month with under two years of data",
    )
    add("--model", metavar="PATH", help="also save the fitted model")
    add(
        "--reuse-model",
        action="store_true",
        help="label with the saved --model instead",
    )

    add = command(_convert, "convert CSV exports to all-text Parquet")
    add("source", help="a semicolon-separated file, or a folder of them")
    add("target", help="path of the Parquet dataset")

    add = command(_quarantine, "split readings into usable and unusable ones", reads)
    add("weather", help="stem of the readings")
    add("accepted", help="path of the usable readings, typed")
    add("rejected", help="path of the other rows, with the reason")

    add = command(
        _sample, "draw towns with their whole histories, for trial runs", reads
    )
    add("weather", help="stem of the readings")
    add("output", help="stem of the sample")
    add("--share", type=float, default=0.1, help="of the town names")
    add("--seed", type=int, default=1)

    add = command(
        _correct, "apply deliveries to stored readings and statistics", reads, reports
    )
    add("weather", help="stem of the archive, which the first run stores")
    add("census", help="stem of the census")
    add("deliveries", help="path of a Parquet batch of the feed")
    add("store", help="folder of the stored tables")

    add = command(
        _revise, "merge population revisions into a stored census", reads, reports
    )
    add("census", help="stem of the census")
    add("revisions", help="path of a Parquet batch of revisions")
    add("store", help="folder of the stored census")

    add = command(
        _watch, "keep a result current from files that arrive", reads, reports
    )
    add(
        "stream",
        choices=_STREAMING_JOBS,
        help="the first four read CSV exports, the others deliveries",
    )
    add("landing", help="folder in which the files arrive")
    add("store", help="folder of the result and of the stream's progress")
    add("--census", metavar="STEM", help="for monthly, variability, clusters and feed")
    add("--weather", metavar="STEM", help="the archive, for alerts")
    add(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: catch up and stop",
    )

    add = command(_run, "run a named analysis on a folder of tables", reports)
    add("name", choices=get_analyses(), metavar="name", help="see the list command")
    add("tables", help="folder with weather_obs.parquet and the other tables")

    command(_list, "list the named analyses")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except ValueError as problem:
        parser.exit(1, f"{parser.prog}: {problem}\n")

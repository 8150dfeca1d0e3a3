"""``python -m seasonvar.llm QUERY FOLDER OUTPUT`` writes one query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seasonvar.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.exact_copies,
        queries.near_copies,
        queries.deduplicated_lines,
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.document_licenses,
        queries.token_counts,
        queries.encoding_checksums,
        queries.chat_trees,
        queries.filter_interactions,
        queries.token_file_checksums,
        queries.best_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = [f"{name}: {query.__doc__}" for name, query in QUERIES.items()]
    parser = argparse.ArgumentParser(
        "python -m seasonvar.llm",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("folder", help="the folder of tables")
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    QUERIES[args.query](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()

from __future__ import annotations

import duckdb
import pytest

from seasonvar.llm import queries
from seasonvar.llm.__main__ import main
from seasonvar.llm.chat import read_conversations
from seasonvar.llm.exact_duplicates import EXACT_DUPLICATE_GROUPS_SQL
from seasonvar.llm.lines import REPEATED_LINES_SQL
from seasonvar.llm.near_duplicates import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpora import sort_rows, run_reference_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(queries.exact_copies, EXACT_DUPLICATE_GROUPS_SQL, id="exact"),
        pytest.param(queries.near_copies, NEAR_DUPLICATE_GROUPS_SQL, id="near"),
        pytest.param(queries.deduplicated_lines, REPEATED_LINES_SQL, id="lines"),
    ],
)
def test_query_matches_reference_sql(spark, small_folder, query, sql):
    rows = duckdb.sql(
        f"SELECT doc_id, text FROM '{small_folder}/documents.parquet'"
    ).fetchall()
    assert sort_rows(query(spark, small_folder)) == run_reference_sql(sql, rows)


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, sample_folder
):
    expected = duckdb.sql(f"""SELECT DISTINCT doc_id
        FROM '{sample_folder}/documents.parquet' d, '{sample_folder}/benchmark.parquet' b
        WHERE contains(lower(d.text), lower(b.text))""")
    contaminated_df = (
        queries.benchmark_leaks(spark, sample_folder)
        .filter("contaminated")
        .select("doc_id")
    )
    assert sort_rows(contaminated_df) == sort_rows(expected.fetchall()) != []


def test_cli_writes_chat_trees_containing_all_turns(spark, small_folder, tmp_path):
    main(["chat_trees", small_folder, f"{tmp_path}/trees"])
    conversations_df = read_conversations(
        spark.read.parquet(f"{tmp_path}/trees"), queries.load_multilingual_codec()
    )
    expected_df = queries.table(spark, small_folder, "conversations").select(
        "conv_id", "role", "text"
    )
    assert sort_rows(
        conversations_df.selectExpr("conv_id", "inline(turns)")
    ) == sort_rows(expected_df)

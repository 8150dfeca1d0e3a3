from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from seasonvar.llm.queries import load_multilingual_codec
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    random_text,
)

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def without_batch_limit(spark):
    yield
    spark.conf.unset(ARROW_MAX_BYTES_CONF)


def write_input_tables(spark, input_dir, doc_rows, benchmark_rows) -> None:
    docs = documents(spark, doc_rows).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "made-up")
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    text = random_text(200, 1)
    benchmark_text = random_text(30, 2)
    clean_docs = {
        10: text,
        12: random_text(30_000, 3),
        14: "short",
        None: random_text(50, 4),
    }
    dropped_by_stage = {
        "language_id": {1: None, 2: "", 3: "404 - 17"},
        "exact_dedup": {4: text.replace(" ", "", 3), 15: "short"},
        "near_dedup": {11: replace_words(text, 50), 13: text.upper()},
        "decontamination": {
            5: f"{random_text(40, 5)} {benchmark_text} {random_text(40, 6)}"
        },
    }
    rows = [
        *clean_docs.items(),
        (14, "short"),
        *[row for dropped in dropped_by_stage.values() for row in dropped.items()],
    ]
    write_input_tables(spark, tmp_path, rows, [(1, benchmark_text), (2, None)])

    docs, remaining_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {
        doc_id for doc_id, _ in rows
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs, remaining_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), remaining_ids - set(dropped_by_stage[name])
        assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "lang"]
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    token_ids = pa.array([row.token_ids for row in encoded_rows], pa.list_(pa.int32()))
    decoded_texts = (
        load_multilingual_codec().decode_lists(token_ids).cast(pa.string()).to_pylist()
    )
    assert len(encoded_rows) == len(clean_docs) and all(
        row.lossless for row in encoded_rows
    )
    assert dict(zip([row.doc_id for row in encoded_rows], decoded_texts)) == clean_docs


def test_large_partition_is_split_into_small_arrow_batches(spark, tmp_path):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 2000) AS text"
    )
    encoded_df = corpus_pipeline.as_token_ids(spark, docs, str(tmp_path))
    batch_sizes = [
        row.size for row in docs.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) > 16 * 2**20 and max(batch_sizes) < 6 * 2**20
    assert encoded_df.filter("lossless").count() == 2000


@pytest.mark.parametrize("own_limit", [None, "1048576"])
def test_run_preserves_session_arrow_batch_limit(
    spark, tmp_path, monkeypatch, own_limit
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    write_input_tables(spark, tmp_path, [(1, "a")], [])
    if own_limit:
        spark.conf.set(ARROW_MAX_BYTES_CONF, own_limit)
    corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(ARROW_MAX_BYTES_CONF, None) == own_limit


def test_language_stage_does_not_parallelize_local_lists(spark, tmp_path, monkeypatch):
    write_input_tables(spark, tmp_path, [(2, random_text(50, 1))], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        spark.sparkContext, "parallelize", lambda *_: pytest.fail("Made an RDD.")
    )
    assert corpus_pipeline.in_known_languages(spark, docs, str(tmp_path)).count() == 1


def test_handles_empty_input(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

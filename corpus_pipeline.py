"""Pipeline that turns raw documents into token ids for model training.

Each stage takes a session, the previous stage's output, and the table directory. All but the last
preserve the input columns. See the operators' docstrings for how nulls, ties and duplicate rows are
handled.

Every stage runs Python code, so it caps the session's Arrow batch size at ``ARROW_BATCH_BYTES``
unless a limit is already configured. The limit must stay in effect until the stage's output is
written, so calling a stage directly leaves it set; :func:`run` restores the original setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonvar.llm.bpe import encode_documents
from seasonvar.llm.decontamination import drop_contaminated
from seasonvar.llm.exact_duplicates import drop_exact_duplicates
from seasonvar.llm.language import fit_language_model, filter_by_language_score
from seasonvar.llm.near_duplicates import drop_near_duplicates
from seasonvar.llm.queries import load_multilingual_codec, table
from seasonvar.llm.texts import MIB
from seasonvar.workspace import new_scratch_path

# A task holds several copies of its batch, in the JVM and in Python, all of them off-heap.
# Spark's default limits allow a batch of documents to grow to 64 MiB.
ARROW_BATCH_BYTES = 5 * MIB
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop texts in no known language."""
    _set_arrow_batch_limit(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    _set_arrow_batch_limit(spark)
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per connected component at 80% similarity."""
    _set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    _set_arrow_batch_limit(spark)
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and check that its token ids decode back to the original."""
    _set_arrow_batch_limit(spark)
    return encode_documents(docs, load_multilingual_codec())


STAGES = [
    ("language_id", in_known_languages),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    The files are written to a new path in the cluster's shared storage, so they survive executor
    loss.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF, None)
    try:
        for name, stage in STAGES:
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    finally:
        if original_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    return docs

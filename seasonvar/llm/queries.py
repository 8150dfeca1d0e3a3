"""Entry points that run each operator with its production settings on a folder of tables.

The folder contains ``documents`` and, for some queries, ``labels``, ``benchmark`` or
``conversations``, each stored as ``<name>.parquet``. Vocabulary files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from seasonvar.llm.bpe import BytePairCodec
from seasonvar.llm.chat import build_conversation_trees, read_conversations
from seasonvar.llm.decontamination import contamination_report
from seasonvar.llm.encoders import TextEncoder
from seasonvar.llm.exact_duplicates import exact_duplicate_groups
from seasonvar.llm.filter_audit import audit_filters
from seasonvar.llm.language import fit_language_model, identify_languages
from seasonvar.llm.licenses import fit_license_model, scan_licenses
from seasonvar.llm.lines import remove_repeated_lines
from seasonvar.llm.near_duplicates import MinHash, near_duplicate_groups
from seasonvar.llm.search import rank_documents
from seasonvar.llm.texts import clean_text
from seasonvar.llm.token_counts import count_tokens
from seasonvar.llm.token_files import ids_crc32, write_token_files
from seasonvar.llm.toxicity import fit_toxicity_model, score_toxicity
from seasonvar.sources.datasets import read_dataset
from seasonvar.workspace import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
FILE_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_dataset(spark, f"{folder}/{name}")


def _resolve_vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_file(
        _resolve_vocabulary_path(ENCODING_RANKS, tokenizer_dir)
    )


def _is_holdout() -> Column:
    """Flag a deterministic 25% of documents that are excluded from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a network trained without the holdout set."""
    docs = table(spark, folder, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% similarity."""
    return near_duplicate_groups(
        table(spark, folder, "documents"), MinHash(threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, table(spark, folder, "labels").filter(~_is_holdout())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    path = _resolve_vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    return exact_duplicate_groups(table(spark, folder, "documents"))


def encoding_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Checksum each document's token ids and decoded text so that encodings can be compared."""
    codec = load_multilingual_codec(tokenizer_dir)
    checksums = codec.checksums(codec.encode(clean_text("text"))).alias("checksums")
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", checksums).select("doc_id", "checksums.*")


def chat_trees(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode conversations as token prefix trees with positions, attention and loss masks."""
    turns = table(spark, folder, "conversations")
    return build_conversation_trees(turns, load_multilingual_codec(tokenizer_dir))


def chat_checksums(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip conversations through prefix trees and return their sizes and checksums."""
    codec = load_multilingual_codec(tokenizer_dir)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return read_conversations(build_conversation_trees(turns, codec), codec).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document and their locations."""
    docs = table(spark, folder, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return contamination_report(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of the five standard filters removes per source, for every filter order."""
    return audit_filters(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def token_file_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    encoder = TextEncoder.from_file(
        _resolve_vocabulary_path(FILE_TOKENIZER, tokenizer_dir)
    )
    docs = table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    stored_docs = write_token_files(docs, encoder, output_path, END_ID).documents()
    return stored_docs.withColumn("ids_crc32", ids_crc32("token_ids")).drop("token_ids")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from seasonvar.llm import gru
from seasonvar.llm.language import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from seasonvar.llm.queries import document_languages, table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    documents,
    sort_rows,
    random_words,
)

# Synthetic languages. The last two share an alphabet and differ only in letter order.
LANGUAGES = {
    "round": lambda seed: random_words(40, seed, "oubdgmn"),
    "rising": lambda seed: [
        "".join(sorted(word)) for word in random_words(40, seed, "aeiklrst")
    ],
    "falling": lambda seed: [
        "".join(sorted(word))[::-1] for word in random_words(40, seed, "aeiklrst")
    ],
}


def make_language_text(language: str, seed: int) -> str:
    return " ".join(LANGUAGES[language](seed))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_language_text(lang, seed), lang)
        for lang in LANGUAGES
        for seed in range(40)
    ]
    rows += [
        (None, "round"),
        ("123", "digits"),
        (make_language_text("round", 99), None),
        *rows[:5],
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.BidirectionalGRU(
        *[param.astype(float) for param in gru.BidirectionalGRU.untrained(3, 4, 2, rng)]
    )
    windows = rng.integers(97, 100, (6, 4)).astype(np.int16)
    labels = np.array([0, 1, 2, 1])
    windows[4:, 0] = gru.PAD

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(label_probs[windows != gru.PAD]).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:12]:
            base_loss = compute_loss()
            weights.flat[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


def reference_forward_pass(
    network: gru.BidirectionalGRU, text: str, window_bytes: int
) -> np.ndarray:
    def compute_logits(window: bytes, direction: int) -> np.ndarray:
        state = np.zeros(network.output.shape[-1])
        logits = []
        for byte in window:
            embedding = network.embedding[:, byte + (gru.PAD + 1) * direction]
            gates = network.gating[direction] @ np.append(state, embedding)
            reset, update = ((1 + gates) / 2).clip(0, 1).reshape(2, -1)
            candidate = network.proposing[direction] @ np.append(
                embedding, reset * state
            )
            state = (1 - update) * state + update * candidate / (1 + abs(candidate))
            logits.append(network.output[direction] @ state)
        return np.array(logits)

    data, position_probs = text.lower().encode(), []
    for start in range(0, len(data), window_bytes):
        window = data[start : start + window_bytes]
        exp_logits = np.exp(
            compute_logits(window, 0)
            + compute_logits(window[::-1], 1)[::-1]
            + network.bias[:, 0]
        )
        position_probs += [row / row.sum() for row in exp_logits]
    return np.mean(position_probs, axis=0)


def test_probabilities_match_reference_forward_pass(model):
    texts = [
        "a",
        "Ünï 中",
        "x" * 64,
        make_language_text("round", 1) + make_language_text("falling", 2),
    ]
    expected = [
        reference_forward_pass(model.network, text, model.window_bytes)
        for text in texts
    ]
    assert np.allclose(model.probabilities(pa.array(texts)), expected, atol=1e-4)


def test_ties_resolve_to_first_language(spark, model):
    uniform_network = model.network._replace(
        output=model.network.output * 0, bias=model.network.bias * 0
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "mud")]), replace(model, network=uniform_network)
    )
    assert tuple(predictions_df.first())[1:3] == ("falling", 0.25)


def test_filter_drops_unknown_languages_and_keeps_mixed_texts(spark, model):
    unknown_texts = [
        "Это предложение написано по-русски.",
        "这句话是用中文写的。",
        "Αυτή είναι μια πρόταση.",
    ]
    known_texts = [
        " ".join(make_language_text(lang, 200) for lang in LANGUAGES),
        make_language_text("round", 200).upper(),
    ]
    filtered_df = filter_by_language_score(
        documents(spark, enumerate([*known_texts, *unknown_texts])), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


@pytest.mark.parametrize("strays", [12, 30])
def test_rare_label_variants_do_not_degrade_predictions(spark, sample_folder, strays):
    docs = table(spark, sample_folder, "documents")
    english_ids = sorted(
        row.doc_id for row in docs.filter("lang = 'en'").select("doc_id").collect()
    )
    label = col("lang")
    for offset, variant in enumerate(["EN", "eng", "en-US"]):
        label = when(
            col("doc_id").isin(english_ids[offset:strays:3]), variant
        ).otherwise(label)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.withColumn("lang", label))
    )
    rows = predictions_df.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert np.mean([row.identified for row in rows]) > 0.99


def test_fit_learns_all_supported_labels_or_raises(spark):
    labelled = spark.range(1000).selectExpr(
        "concat('text ', id) AS text", "string(id % 200) AS lang"
    )
    assert (
        len(fit_language_model(labelled, LanguageTrainingConfig(steps=1)).languages)
        == 200
    )
    with pytest.raises(ValueError, match="raise max_texts"):
        fit_language_model(labelled, LanguageTrainingConfig(max_texts=995))


def test_padding_does_not_affect_probabilities(model):
    window = np.frombuffer(b"aeik lrst", np.uint8).astype(np.int16)[:, None]
    padded = np.vstack([window, np.full((20, 1), gru.PAD, np.int16)])
    expected = model.network.probabilities(window)
    assert np.allclose(model.network.probabilities(padded)[:9], expected, atol=1e-6)


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (lang, make_language_text(lang, seed))
        for lang in LANGUAGES
        for seed in range(100, 120)
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, enumerate(t for _, t in cases)), model)
    )
    assert [predictions[index].lang_pred for index in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert model.languages == ("falling", "rising", "round")


def test_start_and_end_of_long_text_are_weighted_equally(model):
    head = make_language_text("round", 1) * 100
    tail = make_language_text("rising", 1) * 300
    probabilities = model.probabilities(pa.array([head + tail]))[0]
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities[1] > 0.6 and 0.15 < probabilities[2] < 0.35


def test_handles_null_empty_and_duplicate_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- ?"),
        (None, "bomb dug"),
        (4, "mud"),
        (4, "mud"),
    ]
    docs = documents(spark, rows)
    predictions_df = identify_languages(docs, model)
    assert sort_rows(predictions_df.select("doc_id", "lang_pred")) == sort_rows(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "round"),
            (4, "round"),
            (4, "round"),
        ]
    )
    assert {
        row.score for row in predictions_df.filter("lang_pred = 'und'").collect()
    } == {0}
    filtered_rows = sort_rows(filter_by_language_score(docs, model, min_score=0))
    assert filtered_rows == sort_rows(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows[3:]
    )


def test_model_fit_without_labels_identifies_no_language(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    assert fit_language_model(labelled.drop("lang")) == model
    predictions_df = identify_languages(documents(spark, [(1, "a")]), model)
    assert sort_rows(predictions_df) == [(1, "und", 0, False)]
    assert identify_languages(documents(spark, []), model).collect() == []
    filtered_df = filter_by_language_score(
        documents(spark, [(1, "a"), (2, "12"), (3, None)]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_training_is_independent_of_partitioning(labelled):
    config = LanguageTrainingConfig(texts_per_language=10, steps=3)
    network_a, network_b = (
        fit_language_model(labelled.repartition(n), config).network for n in (1, 5)
    )
    assert all(map(np.array_equal, network_a, network_b))


def test_held_out_accuracy(spark, sample_folder):
    predictions_df = document_languages(spark, sample_folder).filter("held_out")
    rows = predictions_df.join(
        table(spark, sample_folder, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97

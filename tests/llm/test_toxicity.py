from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from seasonvar.llm.queries import table, toxicity_scores
from seasonvar.llm.toxicity import (
    ABUSIVE_WORDS,
    FEATURES,
    Lexicon,
    ToxicityModel,
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    sort_rows,
    random_text,
    random_words,
)

# Synthetic insults that can only be learned from the labels. The last is held out from training.
INSULTS = ["grubnak", "grubnik", "zolfur", "grubnoth"]
FAST_TRAINING_CONFIG = ToxicityTrainingConfig(trees=3)


def generate_comment(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = rng.choices(random_words(200, 0), k=rng.randint(10, 80)) + rng.choices(
        INSULTS[:3], k=2 * toxic
    )
    return " ".join(rng.sample(words, len(words)))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [(doc_id, generate_comment(doc_id, toxic)) for doc_id, toxic in labels]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (9999, 1), (400, 0)]
    docs_df = documents(spark, [*rows, *rows[:9], (400, None), (None, "x")])
    return fit_toxicity_model(
        docs_df,
        create_labels_df(spark, labels + edge_case_labels),
        FAST_TRAINING_CONFIG,
    )


def test_extracts_expected_features_from_synthetic_insult():
    lexicon = Lexicon(pa.array(["zolfur", "grub "]), np.tile([2.0, 3.0, 0.0], (5, 1)))
    texts = pa.array(["YOU are an 1d10t, an id!ot!! Zolfur? grubs", "", "idiot", "you"])
    insult_row, empty_row, *single_word_rows = lexicon._features(
        texts, pa.array([4] * 4)
    ).to_pylist()
    assert dict(zip(FEATURES, insult_row, strict=True)) == pytest.approx(
        {
            "log_words": np.log(8),
            "listed_weight": 8,
            "listed_density": 8 / 8,
            "word_weight": 2,
            "word_density": 2 / 8,
            "stem_weight": 3,
            "stem_density": 3 / 8,
            "any_weight": 13,
            "any_density": 13 / 8,
            "strongest_term": 4,
            "second_person_rate": 1 / 8,
            "second_person_proximity": 1 / 3,
            "capitals_rate": 1 / 8,
            "punctuation_rate": 5 / 8,
            "exclamation_rate": 4 / 8,
            "obfuscation_rate": 2 / 8,
            "obfuscated_abuse": 8,
        }
    )
    assert not any(empty_row)
    assert [
        row[FEATURES.index("second_person_proximity")] for row in single_word_rows
    ] == [0, 0]


# Synthetic obfuscated insults, each mapped to its normalized form.
OBFUSCATED_WORDS = {
    "m0r0n": "moron",
    "L0S3R": "loser",
    "1d10t,": "idiot",
    "st*p*d": "stupid",
}
OBFUSCATED_WORDS |= {
    "$hit": "shit",
    "(a$$)": "ass",
    "5cum!": "scum",
    "f***": "fuck",
    "z0lfur": "zolfur",
}
UNOBFUSCATED_WORDS = [
    "1st",
    "mp3",
    "$5",
    "@name",
    "10",
    "*so*",
    "you",
    "You!?",
    "IDIOT.",
    "grubs",
    "--",
    "a-b",
]


def compute_reference_features(text: str, weights: dict[str, float]) -> list[float]:
    raw_words = text.split()
    normalized = [
        OBFUSCATED_WORDS.get(word) or word.lower().strip(string.punctuation)
        for word in raw_words
    ]
    listed_weights = [4.0 * (word in ABUSIVE_WORDS) for word in normalized]
    word_weights = [weights.get(word, 0) for word in normalized]
    stem_weights = [
        max(weights.get(f"{word[:length]} ", 0) for length in (4, 6))
        for word in normalized
    ]
    max_weights = list(map(max, listed_weights, word_weights, stem_weights))
    num_words = len(raw_words)
    second_person_indices = [i for i, word in enumerate(normalized) if word == "you"]
    distances = [
        abs(i - j) for i in second_person_indices for j in np.flatnonzero(max_weights)
    ]
    return [
        *[
            sum(values) / divisor
            for values in (max_weights, listed_weights, word_weights, stem_weights)
            for divisor in (1, num_words)
        ],
        max(max_weights),
        len(second_person_indices) / num_words,
        1 / min(distances, default=np.inf),
        sum(map(str.isupper, raw_words)) / num_words,
        sum(char in string.punctuation for char in text) / num_words,
        sum(char in "!?" for char in text) / num_words,
        sum(word in OBFUSCATED_WORDS for word in raw_words) / num_words,
        sum(
            weight
            for word, weight in zip(raw_words, max_weights)
            if word in OBFUSCATED_WORDS
        ),
        np.log(num_words),
    ]


def test_features_match_reference_implementation():
    long_prefix, rng = "z" * 45, random.Random(1)
    weights = {"zolfur": 2.0, "grub ": 3.0, f"{long_prefix}a": 1.5}
    lexicon = Lexicon(pa.array(list(weights)), np.tile([*weights.values(), 0], (5, 1)))
    vocabulary = [
        *OBFUSCATED_WORDS,
        *UNOBFUSCATED_WORDS,
        f"{long_prefix}a",
        f"{long_prefix}b",
    ]
    texts = [
        *vocabulary,
        *[" ".join(rng.choices(vocabulary, k=size)) for size in range(2, 60)],
    ]
    actual = lexicon._features(pa.array(texts), pa.array([4] * len(texts))).to_pylist()
    assert np.allclose(
        actual, [compute_reference_features(text, weights) for text in texts]
    )


def compute_reference_prediction(
    model: ToxicityModel, features: list[float]
) -> tuple[float, float]:
    tree_predictions = [
        tree.predict(Vectors.dense(features)) for tree in model.trees.trees
    ]
    raw_score = 1 / (1 + np.exp(-2 * np.dot(tree_predictions, model.trees.treeWeights)))
    calibration_curve = (
        model.calibration.boundaries.toArray(),
        model.calibration.predictions.toArray(),
    )
    return raw_score, np.interp(raw_score, *calibration_curve)


def test_scores_match_tree_ensemble_with_monotonic_calibration(spark, model):
    docs_df = documents(
        spark,
        [(doc_id, generate_comment(doc_id, doc_id % 2)) for doc_id in range(500, 512)],
    )
    scores = collect_by_id(score_toxicity(docs_df, model))
    feature_rows = docs_df.select(
        "doc_id", model.lexicon.features(col("text"))
    ).collect()
    expected = sorted(
        (*compute_reference_prediction(model, features), doc_id)
        for doc_id, features in feature_rows
    )
    actual = [scores[doc_id].score for *_, doc_id in expected]
    assert (
        actual
        == sorted(actual)
        == pytest.approx([score for _, score, _ in expected], abs=1e-6)
    )


def test_detects_learned_insults_in_unseen_texts(spark, model):
    rows = [
        (doc_id, generate_comment(doc_id, doc_id % 2)) for doc_id in range(1000, 1060)
    ]
    rows += [
        (1, f"{random_text(20_000, 1)} zolfur grubnak"),
        (3, f"{random_text(20, 2)} GRUBNOTH, grubnoth!"),
    ]
    scores = collect_by_id(score_toxicity(documents(spark, rows), model))
    assert model.calibration is not None
    assert {doc_id for doc_id, row in scores.items() if row.score >= 0.5} == {
        doc_id for doc_id, _ in rows if doc_id % 2
    }


def test_scoring_handles_nulls_duplicates_and_empty_input(spark, model):
    rows = [(1, None), (2, ""), (None, "!!!"), (3, "a"), (3, "a")]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert sorted(repr(row.doc_id) for row in scores) == ["1", "2", "3", "3", "None"]
    assert all(0 <= row.score < 0.3 for row in scores)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "known, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, known, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, known), FAST_TRAINING_CONFIG
    )
    assert sort_rows(score_toxicity(docs_df, model)) == [(1, score), (2, score)]


def test_skips_calibration_with_only_two_labelled_texts(spark):
    docs_df = documents(spark, [(1, "you idiot"), (2, "good day")])
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(1, 1), (2, 0)]), FAST_TRAINING_CONFIG
    )
    assert model.calibration is None
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_held_out_accuracy_brier_score_and_recall(spark, sample_folder):
    scores_df = toxicity_scores(spark, sample_folder).filter("held_out")
    rows = scores_df.join(table(spark, sample_folder, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.93
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) <= 0.06
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.6


def test_lexicon_keeps_all_qualifying_terms_without_size_limit(spark):
    synthetic_terms = sorted(set(random_words(60_000, 3)))
    rows = [
        (
            doc_id,
            " ".join([*synthetic_terms, str(doc_id)]) if doc_id < 3 else str(doc_id),
        )
        for doc_id in range(6)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(6)]
    )
    lexicon = fit_toxicity_model(
        documents(spark, rows), labels_df, ToxicityTrainingConfig(trees=1)
    ).lexicon
    weighted_terms = lexicon.terms.filter(lexicon.weights[-1, :-1] > 0)
    assert len(synthetic_terms) > 50_000 and set(synthetic_terms) <= set(
        weighted_terms.to_pylist()
    )

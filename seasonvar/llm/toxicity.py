"""Toxicity scoring with gradient-boosted trees over a small set of dense features.

A short built-in word list is supplemented by a lexicon learned from the labels, which provides
coverage for other languages. Training features use out-of-fold lexicon weights, so the trees see
the same kind of lexicon errors as they will on unseen texts. One fold is held out from tree
training and used to calibrate the scores with isotonic regression.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    count_if,
    explode_outer,
    lit,
    pmod,
    xxhash64,
)

from seasonvar.llm.texts import column, per_text, clean_text
from seasonvar.llm.words import TokenizedTexts, split_on_whitespace
from seasonvar.workspace import pinned

# Common English insults and profanity.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit clown cretin cunt dickhead disgusting dumb dumbass fuck fucker
    fucking idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit slut
    stupid trash twat wanker whore worthless
""".split()

# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = """
    you you're your yours yourself tu toi vous votre du dich dir dein deine tú usted ustedes
""".split()

# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Trees break ties between splits by feature order, so the combined-lexicon features come first.
FEATURES = (
    "any_weight",
    "any_density",
    "listed_weight",
    "listed_density",
    "word_weight",
    "word_density",
    "stem_weight",
    "stem_density",
    "strongest_term",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse",
    "log_words",
)

_MASK_CHARS = "*#"
_SYMBOL_PATTERN = f"[{''.join(LEETSPEAK_MAP)}{_MASK_CHARS}]"
_LETTERS_AND_SYMBOLS_PATTERN = rf"^(?:\pL|{_SYMBOL_PATTERN})*(?:\pL{_SYMBOL_PATTERN}|{_SYMBOL_PATTERN}\pL)(?:\pL|{_SYMBOL_PATTERN})*$"
# Leading and trailing digits are common ("1st", "mp3") and do not imply obfuscation on their own.
_OBFUSCATED_PATTERN = rf"\pL{_SYMBOL_PATTERN}+\pL|\$\pL|\pL[$@]"
_PUNCTUATION = string.punctuation + "«»“”‘’¡¿…–—"
_STEM_CHARS = (4, 6)
_NUM_FOLDS = 4
_TRAINING_PARTITIONS = 4
# Roughly the learned weight of a term that appears in 30 toxic texts and no non-toxic ones.
_LISTED_WEIGHT = 4.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. The model is fitted on a sample of at most ``max_rows`` labelled rows.

    A term is added to the lexicon if it appears in at least ``min_support`` toxic texts and at
    least ``min_precision`` of the texts containing it are toxic. The lexicon size is not capped.
    """

    max_rows: int = 100_000
    min_support: int = 3
    min_precision: float = 0.8
    trees: int = 15
    depth: int = 3
    min_leaf_rows: int = 15
    seed: int = 1


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _unmask_word(word: str) -> str:
    """Return the first ``ABUSIVE_WORDS`` match, treating masks as wildcards, or else ``word``."""
    pattern = re.sub(f"[{_MASK_CHARS}]", ".", word)
    matches = (
        term
        for term in ABUSIVE_WORDS
        if len(term) == len(word) and re.match(pattern, term)
    )
    return next(matches, word)


def _deobfuscate(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized words and a boolean mask of those that were obfuscated.

    Words are lowercased, trimmed of punctuation and decoded from leetspeak. A word mixing letters
    and symbols counts as obfuscated if it has symbols between letters, a ``$`` next to a letter or
    an ``@`` after one, or if it decodes to one of ``ABUSIVE_WORDS``.
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), re.sub("[$@*]", "", _PUNCTUATION))
    candidate_idx = _to_numpy_mask(pc.invert(pc.utf8_is_alpha(trimmed))).nonzero()[0]
    candidate_idx = candidate_idx[
        _to_numpy_mask(
            pc.match_substring_regex(
                trimmed.take(candidate_idx), _LETTERS_AND_SYMBOLS_PATTERN
            )
        )
    ]
    leet_table = str.maketrans(LEETSPEAK_MAP)
    decoded = [
        _unmask_word(word.translate(leet_table))
        for word in trimmed.take(candidate_idx).to_pylist()
    ]
    decoded = pa.array(decoded, pa.string())
    is_obfuscated = np.zeros(len(trimmed), bool)
    is_abusive = pc.is_in(decoded, value_set=pa.array(ABUSIVE_WORDS))
    is_confirmed = pc.or_(
        is_abusive,
        pc.match_substring_regex(trimmed.take(candidate_idx), _OBFUSCATED_PATTERN),
    )
    is_obfuscated[candidate_idx] = _to_numpy_mask(is_confirmed)
    words = pc.utf8_trim(trimmed, _PUNCTUATION)
    return (
        pc.replace_with_mask(
            words, pa.array(is_obfuscated), decoded.filter(is_confirmed)
        ),
        is_obfuscated,
    )


def _expand_with_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, then one array per stem length. A trailing space marks a term as a stem."""
    stems = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_CHARS]
    return [words, *[pc.binary_join_element_wise(stem, "", " ") for stem in stems]]


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    words, _ = split_on_whitespace(texts).frequencies()
    variants = _expand_with_stems(_deobfuscate(words.vocabulary)[0])
    terms = pa.concat_arrays(variants).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(len(variants), -1).T[words.codes].ravel()
    distinct, _ = TokenizedTexts(
        terms.dictionary, codes, words.offsets * len(variants)
    ).frequencies()
    return distinct.per_text(distinct.vocabulary.take(distinct.codes))


def _pronoun_proximity(
    text_indices: np.ndarray, is_abusive: np.ndarray, is_pronoun: np.ndarray, texts: int
) -> np.ndarray:
    """Return 1 / (minimum word distance from an abusive word to a second-person pronoun) per text."""
    positions = np.flatnonzero(is_abusive | is_pronoun)
    left, right = positions[:-1], positions[1:]
    is_pair = (text_indices[left] == text_indices[right]) & (
        is_pronoun[left] != is_pronoun[right]
    )
    proximity = np.zeros(texts)
    np.maximum.at(proximity, text_indices[left[is_pair]], 1 / (right - left)[is_pair])
    return proximity


@dataclass(frozen=True)
class Lexicon:
    """Learned terms and their weights: one row per held-out fold, then one fitted on all folds.

    The last column of ``weights`` is all zeros and is used for out-of-vocabulary terms.
    """

    terms: pa.Array
    weights: np.ndarray

    def _features(self, texts: pa.Array, folds: pa.Array) -> pa.Array:
        words = split_on_whitespace(texts)
        normalized, is_obfuscated = _deobfuscate(words.vocabulary)
        text_indices = words.owners
        codes = words.codes
        word_counts = np.maximum(words.counts, 1)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values, len(texts))

        def is_in(word_list: list[str]) -> np.ndarray:
            return _to_numpy_mask(pc.is_in(normalized, value_set=pa.array(word_list)))[
                codes
            ]

        word_folds = folds.to_numpy()[text_indices]
        term_indices = [
            pc.index_in(terms, value_set=self.terms)
            for terms in _expand_with_stems(normalized)
        ]
        word_weights, *stem_weights = [
            self.weights[word_folds, idx.fill_null(-1).to_numpy()[codes]]
            for idx in term_indices
        ]
        lexicon_weights = [
            is_in(ABUSIVE_WORDS) * _LISTED_WEIGHT,
            word_weights,
            np.maximum.reduce(stem_weights),
        ]
        combined_weights = np.maximum.reduce(lexicon_weights)
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, text_indices, combined_weights)
        is_pronoun = is_in(SECOND_PERSON_PRONOUNS)
        punctuation_counts = pc.count_substring_regex(
            words.vocabulary, f"[{re.escape(_PUNCTUATION)}]"
        ).to_numpy()
        exclamation_counts = sum(
            pc.count_substring(words.vocabulary, mark).to_numpy() for mark in "!?"
        )
        weight_sums = [
            sum_per_text(weights) for weights in (combined_weights, *lexicon_weights)
        ]
        feature_values = [
            *[
                feature
                for total in weight_sums
                for feature in (total, total / word_counts)
            ],
            max_weights,
            sum_per_text(is_pronoun) / word_counts,
            _pronoun_proximity(
                text_indices, combined_weights > 0, is_pronoun, len(texts)
            ),
            sum_per_text(_to_numpy_mask(pc.utf8_is_upper(words.vocabulary))[codes])
            / word_counts,
            sum_per_text(punctuation_counts[codes]) / word_counts,
            sum_per_text(exclamation_counts[codes]) / word_counts,
            sum_per_text(is_obfuscated[codes]) / word_counts,
            sum_per_text(is_obfuscated[codes] * combined_weights),
            np.log(word_counts),
        ]
        feature_rows = pa.FixedSizeListArray.from_arrays(
            np.transpose(feature_values).ravel(), len(FEATURES)
        )
        return feature_rows.cast(pa.list_(pa.float64()))

    def features(self, text: Column, held_out_fold: Column | None = None) -> Column:
        """Return an array column of the ``FEATURES`` values. ``text`` must not be null."""
        fold = lit(_NUM_FOLDS) if held_out_fold is None else held_out_fold
        return per_text(self._features, "array<double>")(text, fold)


def _fit_lexicon(examples_df: DataFrame, config: ToxicityTrainingConfig) -> Lexicon:
    """Weight each term by log1p of the log-likelihood ratio of its toxic rate to the base rate."""
    bucket = (col("fold") * 2 + col("label")).alias("cell")
    bucket_counts = [count_if(col("cell") == index) for index in range(2 * _NUM_FOLDS)]
    # Add an empty sentinel term to every text to get the total counts. No stem is ever empty.
    terms = array_union(
        per_text(_extract_distinct_terms, "array<string>")("text"), array(lit(""))
    )
    term_counts = examples_df.select(
        explode_outer(terms).alias("term"), bucket
    ).groupBy("term")
    term_counts = term_counts.agg(
        array(*bucket_counts).alias("cells"), F.sum(col("cell") % 2).alias("toxic")
    )
    non_toxic_count = sum(col("cells")[index] for index in range(0, 2 * _NUM_FOLDS, 2))
    # This pre-filter is loose enough to keep any term that qualifies with one fold held out.
    is_candidate = (col("toxic") >= config.min_support) & (
        col("toxic") >= non_toxic_count
    )
    is_sentinel = col("term") == ""
    rows = sorted(term_counts.filter(is_candidate | is_sentinel).collect())

    fold_counts = np.array([row.cells for row in rows], float).reshape(
        -1, _NUM_FOLDS, 2
    )
    total_counts = fold_counts.sum(axis=1, keepdims=True)
    non_toxic, toxic = np.concatenate(
        [total_counts - fold_counts, total_counts], axis=1
    ).T
    toxic_rate = (toxic + 0.5) / (toxic + non_toxic + 1)
    base_rate = toxic_rate[:, :1]
    log_likelihood_ratio = toxic * np.log(toxic_rate / base_rate) + non_toxic * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    meets_thresholds = (toxic >= config.min_support) & (
        toxic >= config.min_precision * (toxic + non_toxic)
    )
    weights = np.log1p(log_likelihood_ratio.clip(0)) * meets_thresholds
    terms = pa.array([row.term for row in rows[1:]], pa.string())
    return Lexicon(terms, np.pad(weights[:, 1:], [(0, 0), (0, 1)]))


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    scored_df = gbt_model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    return scored_df.withColumn("raw", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Training trees needs both classes; without trees, scores are ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels_df``.

    Other labels and null ids are ignored. An id with both labels is treated as toxic, and examples
    are deduplicated by text and label. Calibration is skipped if either class is missing from the
    calibration fold or from the training folds.
    """
    valid_labels_df = labels_df.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels_df = (
        valid_labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label"))
    )
    sample_df = valid_labels_df.toDF("id", "label").orderBy(
        xxhash64("id", lit(config.seed)), "id"
    )
    texts = docs_df.select(
        column(id_col).alias("id"), clean_text(text_col).alias("text")
    )
    examples_df = (
        texts.join(broadcast(sample_df.limit(config.max_rows)), "id")
        .drop("id")
        .distinct()
    )
    text_hash = xxhash64("text", lit(config.seed))
    examples_df = pinned(
        examples_df.withColumn("fold", pmod(text_hash, lit(_NUM_FOLDS)).cast("int"))
    )
    class_counts = examples_df.groupBy(col("fold") == 0, "label").count().collect()
    split_label_pairs = {
        (is_calibration, label) for is_calibration, label, _ in class_counts
    }
    base_rate = sum(label * count for _, label, count in class_counts) / max(
        1, sum(row[2] for row in class_counts)
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon = _fit_lexicon(examples_df, config)
    features = lexicon.features(col("text"), col("fold")).alias("features")
    features_df = pinned(
        examples_df.select(features, "label", "fold").repartition(_TRAINING_PARTITIONS)
    )
    can_calibrate = len(split_label_pairs) == 4
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        minInstancesPerNode=config.min_leaf_rows,
        seed=config.seed,
    )
    train_df = features_df.filter("fold > 0") if can_calibrate else features_df
    gbt_model = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    if not can_calibrate:
        return ToxicityModel(base_rate, lexicon, gbt_model)
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
    calibration = isotonic.fit(
        _with_raw_score(features_df.filter("fold = 0"), gbt_model)
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability that its text is toxic.

    Null texts are scored as empty strings. Scores depend only on the text, so null and duplicate
    ids pass through. Texts are never truncated, so each one must fit in a task's memory.
    """
    texts_df = docs_df.select(
        column(id_col).alias("id"), clean_text(text_col).alias("text")
    )
    if model.trees is None:
        return texts_df.select(
            col("id").alias(id_col), lit(float(model.base_rate)).alias("score")
        )
    features = model.lexicon.features(col("text")).alias("features")
    scored_df = _with_raw_score(texts_df.select("id", features), model.trees)
    if model.calibration is None:
        return scored_df.select(col("id").alias(id_col), col("raw").alias("score"))
    return model.calibration.transform(scored_df).select(
        col("id").alias(id_col), "score"
    )

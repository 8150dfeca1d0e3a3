"""Language identification with a byte-level recurrent network.

The network is small and is trained in a single process on a bounded sample. Inference runs on the
executors and covers every byte of every text, in consecutive windows of the size used in training.
A text's probabilities are the mean over its byte positions. Identification is case-insensitive.

Labels are often noisy, so labels with very few rows are dropped, rare languages are sampled less
often than frequent ones, and the true label frequencies are applied as priors after training. This
keeps a misspelled label from capturing texts of the real language. An extra class, trained on
random noise, represents "no known language"; its rejection threshold is calibrated on held-out
excerpts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from seasonvar.llm import gru
from seasonvar.llm.texts import column, per_text, concat_ranges, clean_text, utf8_bytes

UNDETERMINED = "und"
# Avoid multiples of a large power of two: rows of that length would cause cache line conflicts.
_WINDOW_BATCH_SIZE = 400
_HOLDOUT_INTERVAL = 8
_NOISE_TEXTS = 480
_NOISE_CHARS = 96

# Inclusive code point ranges of the alphabets used to generate noise: printable ASCII, Greek,
# Cyrillic, Hebrew, Arabic, Indic scripts, Thai, Georgian to Ethiopic, kana, Han and Hangul.
_NOISE_ALPHABETS = [
    (0x0021, 0x007E),
    (0x03B1, 0x03C9),
    (0x0430, 0x044F),
    (0x05D0, 0x05EA),
    (0x0627, 0x064A),
    (0x0900, 0x0DFF),
    (0x0E01, 0x0E3A),
    (0x10D0, 0x137F),
    (0x3041, 0x30FA),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7A3),
]


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling and training settings for the language model.

    About ``texts_per_language`` excerpts of at most ``excerpt_chars`` code points are sampled per
    label, or fewer if the total would exceed ``max_texts``, which bounds the data collected to the
    driver. A label is dropped if it has fewer than ``min_texts`` rows and less than ``min_share``
    of all labelled rows. The remaining labels are sampled in proportion to their row count raised
    to the power of ``tempering``, and noise makes up ``noise_share`` of the training examples.
    ``false_rejections`` is the approximate fraction of labelled texts that may be rejected as
    noise. ``units`` is the hidden size and ``byte_features`` the embedding size per direction.
    """

    texts_per_language: int = 1000
    excerpt_chars: int = 512
    max_texts: int = 128_000
    min_texts: int = 5
    min_share: float = 0.01
    tempering: float = 0.5
    noise_share: float = 0.1
    false_rejections: float = 0.002
    units: int = 16
    byte_features: int = 8
    window_bytes: int = 64
    windows_per_step: int = 64
    steps: int = 200
    rate: float = 0.03
    seed: int = 1


def _windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    positions = starts + np.arange(size)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.int16), gru.PAD
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with one class for each of ``languages``, followed by a noise class.

    A text is rejected as noise if its noise probability exceeds ``most_noise``.
    """

    languages: tuple[str, ...]
    network: gru.BidirectionalGRU | None
    window_bytes: int
    most_noise: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with one row per text; all zeros for an empty text."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        lengths = np.diff(offsets)
        window_counts = -(-lengths // self.window_bytes)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts)
            * self.window_bytes
        )
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _windows(
                data, starts[batch], offsets[text_indices[batch] + 1], self.window_bytes
            )
            masked_probs = (
                self.network.probabilities(windows) * (windows != gru.PAD)[:, None]
            )
            np.add.at(totals, text_indices[batch], masked_probs.sum(axis=0).T)
        return totals / np.maximum(lengths, 1)[:, None]

    def _identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = self.probabilities(texts)
        lang_probs = probabilities[:, :-1]
        noise_probs = probabilities[:, -1]
        predicted = np.where(
            has_letter,
            np.array(self.languages)[lang_probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return (
            predicted,
            lang_probs.max(axis=1).clip(0, 1) * has_letter,
            has_letter & (noise_probs <= self.most_noise),
        )

    def identify(self, text: Column) -> Column:
        """Return a struct column with the fields ``lang_pred``, ``score`` and ``identified``.

        ``lang_pred`` is the most likely language, with ties broken alphabetically, and ``score`` is
        its probability. ``identified`` is false if the text is rejected as noise. Texts without
        letters, and all texts if the model has no languages, get ``und``, a score of 0 and are not
        identified.
        """
        return per_text(
            self._identify, "lang_pred string, score double, identified boolean"
        )(text)


def _count_supported_labels(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> dict[str, int]:
    """Return the row count of each label that has enough rows to train on."""
    min_rows = min(config.min_texts, config.min_share * labelled_df.count())
    max_labels = config.max_texts // config.min_texts
    supported_df = labelled_df.groupBy("lang").count().filter(col("count") >= min_rows)
    label_counts = dict(supported_df.limit(max_labels + 1).collect())
    if len(label_counts) > max_labels:
        raise ValueError(
            f"There are more than {max_labels} labels to learn; raise max_texts."
        )
    return label_counts


def _sample_excerpts(
    labelled_df: DataFrame, label_counts: dict[str, int], config: LanguageTrainingConfig
) -> dict[str, list[str]]:
    """Sample excerpts per language by text hash, so the result is independent of partitioning."""
    quota = min(
        config.texts_per_language, config.max_texts // max(len(label_counts), 1)
    )
    # Use an Arrow table: a list would start a second pool of Python workers, which executors keep.
    schema = pa.schema({"lang": pa.string(), "rows": pa.int64()})
    counts_df = labelled_df.sparkSession.createDataFrame(
        pa.table([list(label_counts), list(label_counts.values())], schema=schema)
    )
    text_hash = xxhash64("text", lit(config.seed))
    max_start = greatest(length("text") - config.excerpt_chars, lit(0))
    start = (pmod(xxhash64(text_hash), max_start + 1) + 1).cast("int")
    excerpts_df = (
        labelled_df.join(broadcast(counts_df), "lang")
        .filter(pmod(text_hash, col("rows")) < quota)
        .select(
            "lang", substring("text", start, lit(config.excerpt_chars)).alias("text")
        )
        .filter(col("text").rlike(r"\p{L}"))
    )
    by_language = {}
    for language, text in sorted(excerpts_df.distinct().collect()):
        by_language.setdefault(language, []).append(text)
    return by_language


def _generate_noise_text(rng: np.random.Generator) -> str:
    """Generate random characters from a single alphabet, with or without spaces."""
    first, last = rng.choice(_NOISE_ALPHABETS)
    code_points = rng.integers(first, last + 1, _NOISE_CHARS)
    code_points[rng.random(_NOISE_CHARS) < rng.choice([0, 0.15])] = ord(" ")
    return "".join(map(chr, code_points))


def _generate_batches(
    texts_by_class: list[list[str]],
    sampling_probs: np.ndarray,
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random byte windows and labels, sampling classes by ``sampling_probs``."""
    class_sizes = np.array([len(texts) for texts in texts_by_class])
    data, offsets = utf8_bytes(
        pc.utf8_lower([text for texts in texts_by_class for text in texts])
    )
    while True:
        labels = rng.choice(len(class_sizes), config.windows_per_step, p=sampling_probs)
        text_indices = (np.cumsum(class_sizes) - class_sizes)[labels] + rng.integers(
            class_sizes[labels]
        )
        starts = rng.integers(offsets[text_indices], offsets[text_indices + 1])
        yield _windows(
            data, starts, offsets[text_indices + 1], config.window_bytes
        ), labels


def _calibrate_noise_threshold(
    model: LanguageModel, held_out: list[list[str]], false_rejection_rate: float
) -> float:
    """Return the noise probability above which a text is rejected.

    This is the midpoint between the medians for real texts and for noise, raised if needed to stay
    within ``false_rejection_rate``.
    """
    *texts_by_language, noise_texts = held_out
    texts = pa.array(
        [text for excerpts in texts_by_language for text in excerpts] or [""]
    )
    text_scores, noise_scores = (
        model.probabilities(batch)[:, -1] for batch in (texts, pa.array(noise_texts))
    )
    midpoint = (np.median(text_scores) + np.median(noise_scores)) / 2
    return float(max(midpoint, np.quantile(text_scores, 1 - false_rejection_rate)))


def fit_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language model on the labelled rows that contain at least one letter.

    If the label column is missing, the model has no languages. Duplicate rows are deduplicated for
    training, but all count towards their label's frequency.
    """
    label = column(lang_col) if lang_col in docs.columns else lit(None)
    labelled_df = docs.select(
        label.cast("string").alias("lang"), clean_text(text_col).alias("text")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    label_counts = _count_supported_labels(labelled_df, config)
    sample = _sample_excerpts(labelled_df, label_counts, config)
    if not sample:
        return LanguageModel((), None, config.window_bytes)

    def normalize_with_noise(weights: np.ndarray) -> np.ndarray:
        return np.append(
            weights / weights.sum() * (1 - config.noise_share), config.noise_share
        )

    rng = np.random.default_rng(config.seed)
    row_counts = np.array([label_counts[language] for language in sample])
    priors = normalize_with_noise(row_counts)
    sampling_probs = normalize_with_noise(row_counts**config.tempering)
    texts_by_class = [
        *sample.values(),
        [_generate_noise_text(rng) for _ in range(_NOISE_TEXTS)],
    ]
    holdout_slice = slice(_HOLDOUT_INTERVAL - 1, None, _HOLDOUT_INTERVAL)
    held_out = [texts[holdout_slice] for texts in texts_by_class]
    for texts in texts_by_class:
        del texts[holdout_slice]
    network = gru.BidirectionalGRU.untrained(
        len(texts_by_class), config.units, config.byte_features, rng
    )
    batches = _generate_batches(texts_by_class, sampling_probs, config, rng)
    network = gru.train(network, batches, config.steps, config.rate)
    network.bias[:, 0] += np.log(priors / sampling_probs)
    model = LanguageModel(tuple(sample), network, config.window_bytes)
    return replace(
        model,
        most_noise=_calibrate_noise_threshold(model, held_out, config.false_rejections),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the fields of :meth:`LanguageModel.identify`.

    Null texts are treated as empty. Each row is classified on its text alone, so null and duplicate
    ids pass through. Texts are never truncated, so each must fit in a task's memory.
    """
    predictions_df = docs.select(
        column(id_col).alias("id"), model.identify(clean_text(text_col)).alias("found")
    )
    return predictions_df.select(col("id").alias(id_col), "found.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.0,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that the model identifies with a score of at least ``min_score``.

    By default a text may mix any of the known languages. Texts without letters are always dropped,
    and duplicate rows are either all kept or all dropped. A model with no languages has no basis
    for rejecting other texts, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(clean_text(text_col).rlike(r"\p{L}"))
    prediction = model.identify(clean_text(text_col))
    return docs.filter(prediction["identified"] & (prediction["score"] >= min_score))

"""Detect licence notices in documents with a paragraph-level classifier.

A multi-label logistic regression over word n-grams scores each licence family independently, so a
paragraph can match several. An extra class, ``unknown``, covers notices of any other licence. The
model is trained on full licence texts, synthetic notices from ``license_notices``, and a bounded
sample of corpus prose as negatives. The known families and ``unknown`` are calibrated separately
on held-out examples.

Only the classifier predicts a family. Predictions that the family's templates do not confirm are
dropped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    left,
    lit,
    pmod,
    size,
    sort_array,
    split,
    xxhash64,
)

from seasonvar.llm.license_notices import (
    LICENSE_FAMILIES,
    OOV_WORD,
    UNKNOWN,
    Example,
    generate_synthetic_notices,
)
from seasonvar.llm.ngram_regression import NGramVocabulary, LogisticRegression, sigmoid
from seasonvar.llm.spdx import TAG, leading_expression
from seasonvar.llm.texts import (
    MIB,
    column,
    sizes_to_offsets,
    per_text,
    concat_ranges,
    clean_text,
)
from seasonvar.llm.words import TokenizedTexts, split_on_whitespace

CLASSES = (*LICENSE_FAMILIES, UNKNOWN)

# Paragraphs are scored in sliding windows of this many words with 50% overlap, so that long
# surrounding prose cannot dilute a notice.
_WINDOW_WORDS = 64
_MIN_DISTINCTIVE_WORDS = 8
_SHARED_WORDING_THRESHOLD = 0.7
_HOLDOUT_INTERVAL = 5
_LICENSE_CUES = r"(?i)licen[sc]|copyright|rights|rechte|droits|derechos|public domain|permission|cc.by|gpl"
_SUBTOKEN_PATTERN = re.compile(r"(v?\d+(?:\.\d+)*)|((?:(?!v\d)[^\W\d_])+)")
_GENERIC_TOKENS = {"license", "public", "software", "0"}
_NOTICE_SCHEMA = "license: string, first_line: int, last_line: int, probability: double, similarity: double"


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Sampling and training settings for the licence classifier.

    At most ``prose_paragraphs`` lines are sampled from the corpus as prose, each truncated to
    ``prose_chars`` characters.
    """

    prose_paragraphs: int = 1000
    prose_chars: int = 400
    examples_per_class: int = 500
    epochs: int = 8
    seed: int = 1


def _tokenize_word(word: str) -> list[str]:
    """Split a word into case-folded letter runs, "0" for each number, and a final "." or ":".

    The punctuation token is added only if the word ends a sentence or ends with a colon.
    """
    normalized = word.casefold().replace("licenc", "licens")
    stripped = normalized.rstrip(".,:;!?")
    tokens = (
        [stripped]
        if stripped.isalpha()
        else [letters or "0" for _, letters in _SUBTOKEN_PATTERN.findall(stripped)]
    )
    return (
        [*tokens, "."]
        if word[-1] in ".!?"
        else [*tokens, ":"] if word[-1] == ":" else tokens
    )


def _words(texts: pa.Array | Sequence[str]) -> TokenizedTexts:
    return split_on_whitespace(pa.array(texts, pa.string())).split(_tokenize_word)


def _tokenize_without_punctuation(text: str) -> list[str]:
    return [
        token
        for word in text.split()
        for token in _tokenize_word(word)
        if token not in ".:"
    ]


def _pairs(words: Sequence[str]) -> set:
    """Return the bigrams used for template matching, or the unigram if there is only one word."""
    return set(pairwise(words)) or set(words)


def _containment(template: set, text_ngrams: set) -> float:
    return len(template & text_ngrams) / len(template)


class LicenseTemplates:
    """Templates for each family: its names, boilerplate and sentences unique to its full texts."""

    def __init__(self) -> None:
        self._owners = {
            " ".join(_tokenize_without_punctuation(alias)): name
            for name, family in LICENSE_FAMILIES.items()
            for alias in (*family.names, *family.short_names, *family.identifiers)
        }
        self._names = re.compile(
            rf"\b(?:{'|'.join(sorted(self._owners, key=len)[::-1])})\b"
        )
        self._pairs = {
            name: [
                _pairs(_tokenize_without_punctuation(text)) for text in family.sentences
            ]
            for name, family in LICENSE_FAMILIES.items()
        }
        for alias, name in self._owners.items():
            self._pairs[name].append(_pairs(alias.split()))

    def add_whole_texts(self) -> Iterator[Example]:
        """Add distinctive sentences from the full licence texts as templates, and yield examples.

        Short sentences are skipped. A sentence shared with another family is yielded without a
        label; any other is labelled with its family.
        """
        sentences = [
            (name, sentence, _pairs(_tokenize_without_punctuation(sentence)))
            for name, family in LICENSE_FAMILIES.items()
            for text in family.texts
            for sentence in re.split(r"(?<=[.!?])\s+|\n\s*\n", text)
        ]
        for name, sentence, bigrams in sentences:
            if len(bigrams) >= _MIN_DISTINCTIVE_WORDS:
                other_bigrams = (
                    ngrams for other_name, _, ngrams in sentences if other_name != name
                )
                is_distinctive = all(
                    _containment(bigrams, ngrams) < _SHARED_WORDING_THRESHOLD
                    for ngrams in other_bigrams
                )
                self._pairs[name] += [bigrams] * is_distinctive
                yield sentence, {name} if is_distinctive else set()

    def similarity(self, text: str, family: str) -> float:
        """Return the highest containment of any of the family's templates in the text.

        Names of other families are masked first, so "CC BY-SA" does not match "CC BY".
        """
        normalized = " ".join(_tokenize_without_punctuation(text))
        tokens = self._names.sub(
            lambda match: match[0] if self._owners[match[0]] == family else "-",
            normalized,
        ).split()
        text_ngrams = {*tokens, *pairwise(tokens)}
        return max(
            _containment(template, text_ngrams) for template in self._pairs[family]
        )

    def _naming(self, families: Sequence[str]) -> set[str]:
        return {
            word
            for alias, name in self._owners.items()
            if name in families
            for word in alias.split()
        }

    def without_names(
        self, text: str, rejected: Sequence[str], confirmed: Sequence[str]
    ) -> str:
        """Replace words from the names of rejected families with ``OOV_WORD``.

        Generic words and words that also occur in a confirmed family's names are kept.
        """
        words_to_mask = (
            self._naming(rejected) - self._naming(confirmed) - _GENERIC_TOKENS
        )
        return " ".join(
            OOV_WORD if word in words_to_mask else word for word in text.split()
        )


def _expand_spdx_tags(line: str) -> list[str]:
    prefix, *tagged_segments = line.split(TAG)
    lines = [prefix]
    for expression, rest in map(leading_expression, tagged_segments):
        lines += (
            [f"{TAG} {identifier}." for identifier in expression.licenses] + [rest]
            if expression
            else [TAG + rest]
        )
    return lines


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all lines, with the text index and line number of each.

    SPDX expressions are expanded to one line per licence.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines, line_counts = (
        lines_by_text.flatten(),
        pc.list_value_length(lines_by_text).to_numpy(),
    )
    has_tag = pc.match_substring_regex(lines, TAG)
    expansions = [_expand_spdx_tags(line) for line in lines.filter(has_tag).to_pylist()]
    repeats = np.ones(len(lines), np.int64)
    repeats[np.flatnonzero(has_tag)] = list(map(len, expansions))
    source_indices = np.repeat(np.arange(len(lines)), repeats)
    if expansions:
        expanded_lines = pa.array(
            [line for expansion in expansions for line in expansion], lines.type
        )
        lines = pc.replace_with_mask(
            lines.take(source_indices), has_tag.take(source_indices), expanded_lines
        )
    text_indices = np.repeat(np.arange(len(texts)), line_counts)
    line_numbers = concat_ranges(np.zeros_like(line_counts), line_counts)
    return lines, text_indices[source_indices], line_numbers[source_indices]


def _split_paragraphs(
    lines: pa.Array, text_indices: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Group lines into paragraphs, returning their tokens and their offsets into ``lines``."""
    tokens = _words(lines)
    trimmed = pc.ascii_rtrim_whitespace(lines)
    is_end = np.any([pc.ends_with(trimmed, mark) for mark in ".!?"], axis=0) | (
        tokens.counts == 0
    )
    is_start = np.ones(len(lines) + 1, bool)
    is_start[1:-1] = (
        is_end[:-1] | (tokens.counts[1:] == 0) | (text_indices[1:] != text_indices[:-1])
    )
    line_offsets = np.flatnonzero(is_start)
    return tokens._replace(offsets=tokens.offsets[line_offsets]), line_offsets


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier over ``CLASSES`` and the templates that confirm its predictions."""

    regression: LogisticRegression
    templates: LicenseTemplates

    def _probabilities(self, paragraphs: TokenizedTexts) -> np.ndarray:
        """Return the maximum probability over all windows for each paragraph and class."""
        stride = _WINDOW_WORDS // 2
        window_counts = np.maximum(-(-paragraphs.counts // stride) - 1, 1)
        starts = (
            np.repeat(paragraphs.offsets[:-1], window_counts)
            + concat_ranges(window_counts * 0, window_counts) * stride
        )
        sizes = np.minimum(
            np.repeat(paragraphs.offsets[1:], window_counts) - starts, _WINDOW_WORDS
        )
        token_ids = paragraphs.codes.take(concat_ranges(starts, sizes))
        logits = self.regression.logits(
            TokenizedTexts(paragraphs.vocabulary, token_ids, sizes_to_offsets(sizes))
        )
        return sigmoid(
            np.maximum.reduceat(logits, sizes_to_offsets(window_counts)[:-1])
        )

    def _confirmed(
        self, text: str, class_probs: dict[str, float], min_similarity: float
    ) -> list[tuple]:
        predicted = [
            family for family in LICENSE_FAMILIES if class_probs[family] >= 0.5
        ]
        candidates = [
            (family, class_probs[family], self.templates.similarity(text, family))
            for family in predicted
        ]
        rejected = [
            family
            for family, _, similarity in candidates
            if similarity < min_similarity
        ]
        confirmed = [notice for notice in candidates if notice[0] not in rejected]
        if not rejected and class_probs[UNKNOWN] < 0.5:
            return confirmed
        # A window may have truncated a known name, and a rejected name may hide an unknown licence.
        # Reclassify the full sentences that mention a licence, with the rejected names masked.
        text = self.templates.without_names(
            text, rejected, [family for family, *_ in confirmed]
        )
        license_sentences = [
            sentence
            for sentence in text.replace(". ", ".\n").split("\n")
            if "licens" in sentence
        ]
        unknown_prob = (
            self._probabilities(_words(license_sentences))[:, -1].max()
            if license_sentences
            else 0
        )
        return (
            [*confirmed, (UNKNOWN, unknown_prob, 0.0)]
            if unknown_prob >= 0.5
            else confirmed
        )

    def notices(self, texts: pa.Array, min_similarity: float) -> list[list[tuple]]:
        """Return the notices in each text, as described in :func:`scan_licenses`."""
        lines, text_indices, line_numbers = _split_lines(texts)
        paragraphs, line_offsets = _split_paragraphs(lines, text_indices)
        probabilities = self._probabilities(paragraphs)
        notices_by_text = [{} for _ in texts]
        cache = {}
        for i in np.flatnonzero(probabilities.max(axis=1) >= 0.5):
            token_ids = paragraphs.codes[slice(*paragraphs.offsets[i : i + 2])]
            text = " ".join(paragraphs.vocabulary.take(token_ids).to_pylist())
            if text not in cache:
                class_probs = dict(zip(CLASSES, probabilities[i]))
                cache[text] = self._confirmed(text, class_probs, min_similarity)
            line_span = (
                line_numbers[line_offsets[i]],
                line_numbers[line_offsets[i + 1] - 1],
            )
            for name, *scores in cache[text]:
                notices_by_text[text_indices[line_offsets[i]]].setdefault(
                    (name, *line_span), scores
                )
        return [
            [(*notice, *scores) for notice, scores in text_notices.items()]
            for text_notices in notices_by_text
        ]


def _sample_prose(
    docs: DataFrame, text_col: str, config: LicenseTrainingConfig
) -> list[str]:
    """Sample documents and take one line from each, excluding lines that may mention a licence."""
    hashed_df = docs.select(clean_text(text_col).alias("text")).select(
        xxhash64("text", lit(config.seed)).alias("draw"),
        split("text", "\n").alias("lines"),
    )
    line = col("lines")[pmod(xxhash64("draw"), size("lines"))]
    lines_df = hashed_df.select(
        "draw", left(line, lit(config.prose_chars)).alias("line")
    )
    sample_df = lines_df.orderBy("draw").limit(config.prose_paragraphs)
    return sorted(
        {
            row.line
            for row in sample_df.filter(~col("line").rlike(_LICENSE_CUES)).collect()
        }
    )


def _fit_classifier(prose: list[str], config: LicenseTrainingConfig) -> LicenseModel:
    rng = random.Random(config.seed)
    templates = LicenseTemplates()
    sentences = list(templates.add_whole_texts())
    # Use word-shuffled sentences as negatives to shift weight from individual words to phrases.
    shuffled = [
        " ".join(rng.sample(words := text.split(), len(words))) for text, _ in sentences
    ]
    examples = [*generate_synthetic_notices(prose, config.examples_per_class, rng)]
    examples += [(text, set()) for text in (*prose, *shuffled)]
    rng.shuffle(examples)
    holdout_size = len(examples) // _HOLDOUT_INTERVAL

    def encode_examples(subset: list[Example]) -> tuple[TokenizedTexts, np.ndarray]:
        targets = np.array(
            [[name in labels for name in CLASSES] for _, labels in subset]
        )
        return _words([text for text, _ in subset]), targets

    vocabulary = _words(
        [text for text, _ in (*sentences, *generate_synthetic_notices([], 200, rng))]
    ).vocabulary
    tokens, targets = encode_examples(
        [*examples[holdout_size:], *sentences, *sentences]
    )
    ngrams = NGramVocabulary(
        vocabulary.filter(pc.not_equal(vocabulary, OOV_WORD)), tokens
    )
    regression = LogisticRegression.fit(
        ngrams, tokens, targets, config.epochs, config.seed
    )
    unknown_mask = np.array(CLASSES) == UNKNOWN
    held_out = encode_examples(examples[:holdout_size])
    regression = regression.calibrated(*held_out, unknown_mask).calibrated(
        *held_out, ~unknown_mask
    )
    return LicenseModel(regression, templates)


def fit_license_model(
    docs: DataFrame,
    config: LicenseTrainingConfig = LicenseTrainingConfig(),
    text_col: str = "text",
) -> LicenseModel:
    """Train the licence classifier with negative examples from ``docs``, which may be empty."""
    return _fit_classifier(_sample_prose(docs, text_col, config), config)


def _extract_spdx_expressions(texts: pa.Array) -> list[list[str]]:
    expressions_by_text = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(pc.match_substring_regex(texts, TAG)):
        parsed = map(leading_expression, texts[i].as_py().split(TAG)[1:])
        expressions_by_text[i] = sorted(
            {expression.spelling for expression, _ in parsed if expression}
        )
    return expressions_by_text


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its sorted ``licenses``, their source ``notices``, and ``spdx``.

    A paragraph ends at a blank line or at a line that ends a sentence. It produces a notice for
    every class with a ``probability`` of at least 0.5, so no tie-breaking is needed. Notices are
    ordered by paragraph, then by ``CLASSES``, and include the paragraph's zero-based line range. A
    notice of a known family must also reach ``min_similarity``, measured as the fraction of the
    best-matching template's bigrams found in the paragraph. ``spdx`` lists the well-formed SPDX
    expressions, which distinguish a choice of licences (OR) from a combination (AND); each licence
    in an expression is classified separately.

    Null and empty texts have no notices. Each row is classified on its text alone, so null and
    duplicate ids pass through. Texts are never truncated, so each must fit in a task's memory.
    """
    scan_udf = per_text(
        lambda texts: (
            model.notices(texts, min_similarity),
            _extract_spdx_expressions(texts),
        ),
        f"notices array<struct<{_NOTICE_SCHEMA}>>, spdx array<string>",
        2 * MIB,
    )
    scanned_df = docs.select(
        column(id_col).alias("id"), scan_udf(clean_text(text_col)).alias("found")
    )
    licenses = sort_array(array_distinct("found.notices.license")).alias("licenses")
    return scanned_df.select(col("id").alias(id_col), licenses, "found.*")

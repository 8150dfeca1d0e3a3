"""Detect benchmark items in documents using SimHash over windows of roughly the items' length.

Items of similar length share a window shape (size and stride). Every window of an item is indexed,
and documents are scanned at that stride, so any copy of an item shares a window with it. All
fingerprints within a Hamming radius are candidates. A truncated or edited copy can fall outside the
radius, so spans containing enough of an item's shingles are also candidates. Each candidate is then
verified against the actual words.

The corpus is scanned and fingerprinted once, regardless of benchmark size. A small benchmark is
broadcast to the scan tasks. A large one stays distributed and is joined to the fingerprints.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from seasonvar.llm.fingerprints import (
    HammingIndex,
    hamming_join,
    compute_simhashes,
    window_shape,
    window_starts,
)
from seasonvar.llm.groups import with_group_aggregates
from seasonvar.llm.texts import (
    MIB,
    column,
    select_id_and_text,
    sizes_to_offsets,
    iter_slices,
    concat_ranges,
    wrap_in_struct,
)
from seasonvar.llm.words import TokenizedTexts, split_normalized_words
from seasonvar.operators.joins import lookup_join, measure_size_bytes
from seasonvar.workspace import pinned

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 22
_LEAK_FIELDS = {
    "id": pa.int64(),
    "item_id": pa.int64(),
    "first_word": pa.int32(),
    "similarity": pa.float64(),
}
_LEAK_SCHEMA = "id long, item_id long, first_word int, similarity double"
_HASHED_SCHEMA = """owner long, size int, stride int, starts array<int>, prints array<long>,
    weights array<long>"""

# Maps (size, stride) to the word offsets at which windows of that shape start.
_Windows = dict[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    A leak is a window of the item's length whose weighted Jaccard similarity, over shingles of
    ``shingle_words`` words, is at least ``threshold``. Each occurrence of a shingle is weighted by
    its character count. Candidates are windows whose 64-bit SimHash is within Hamming distance
    ``radius`` and, if ``shingle_screen`` is enabled, windows whose shingles could reach the
    threshold. Verbatim copies are always found, even with the screen disabled. A benchmark of up to
    ``broadcast_bytes`` is broadcast, which changes the query plan but not the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    shingle_screen: bool = True
    broadcast_bytes: int = MIB


def _build_item_windows(words: TokenizedTexts) -> _Windows:
    """Return every window of each item, using the window shape for the item's length."""
    items_by_shape = defaultdict(list)
    for item_idx in np.flatnonzero(words.counts):
        items_by_shape[window_shape(words.counts[item_idx])].append(item_idx)
    return {
        shape: window_starts(words, shape[0], 1, indices)
        for shape, indices in items_by_shape.items()
    }


def _build_text_windows(
    words: TokenizedTexts, shapes: Iterable[tuple[int, int]]
) -> _Windows:
    return {
        shape: window_starts(words, *shape, np.arange(len(words.counts)))
        for shape in shapes
    }


def _prints(words: TokenizedTexts, windows: _Windows) -> list[np.ndarray]:
    return compute_simhashes(
        words, [(size, starts) for (size, _), starts in windows.items()]
    )


def _shingle_weights(
    words: TokenizedTexts, starts: np.ndarray, size: int
) -> np.ndarray:
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    return sum(word_lengths[words.codes[starts + shift]] for shift in range(size))


def _group_items_by_shingle_size(
    words: TokenizedTexts, search: LeakSearchConfig
) -> dict[int, np.ndarray]:
    sizes = np.minimum(words.counts, search.shingle_words * search.shingle_screen)
    return {
        size: np.flatnonzero(sizes == size)
        for size in np.unique(sizes[sizes > 0]).tolist()
    }


def _hash_shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive codes."""
    hashes = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for shift in range(size):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


class _ShingleIndex:
    """Index for finding text spans that contain a given fraction of an item's shingle weight.

    A window's similarity is bounded by the fraction of the item it contains, so no window that
    reaches the threshold is missed. Hash collisions can only add false positives.
    """

    def __init__(self, words: TokenizedTexts, items: np.ndarray, size: int) -> None:
        self._words = words
        self._items = items
        self._size = size
        counts = words.counts[items] - size + 1
        starts = concat_ranges(words.offsets[items], counts)
        self._offsets = sizes_to_offsets(counts)
        self._keys = _hash_shingles(words.codes.astype(np.uint64), size)[starts]
        self._weights = _shingle_weights(words, starts, size)
        self._totals = np.add.reduceat(self._weights, self._offsets[:-1])
        self._used = np.zeros(2**_SLOT_BITS, bool)
        self._used[self._slots(self._keys)] = True

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def stretches(
        self, words: TokenizedTexts, min_fraction: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate item with the word offset of the first shared shingle in each span."""
        vocabulary = self._words.vocabulary
        mapped_codes = pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(
            len(vocabulary)
        )
        keys = _hash_shingles(
            mapped_codes.to_numpy().astype(np.uint64)[words.codes], self._size
        )
        positions = np.flatnonzero(self._used[self._slots(keys)])
        positions = positions[np.isin(keys[positions], self._keys)]
        keys = keys[positions]
        weights = _shingle_weights(words, positions, self._size)
        min_weights = np.floor(min_fraction * self._totals)
        matched_weights = np.add.reduceat(
            self._weights * np.isin(self._keys, keys), self._offsets[:-1]
        )
        for idx in np.flatnonzero(matched_weights >= min_weights):
            item_keys = self._keys[self._offsets[idx] : self._offsets[idx + 1]]
            is_shared = np.isin(keys, item_keys)
            starts = positions[is_shared]
            prefix_sums = sizes_to_offsets(weights[is_shared])
            span_weights = (
                prefix_sums[np.searchsorted(starts, starts + len(item_keys))]
                - prefix_sums[:-1]
            )
            yield self._items[idx], starts[span_weights >= min_weights[idx]]


def _build_weighted_shingles(words: Sequence[str], size: int) -> Counter:
    weights = Counter()
    for shingle in zip(*[words[shift:] for shift in range(size)]):
        weights[shingle] += sum(map(len, shingle))
    return weights


def _decode_words(words: TokenizedTexts, start: int, stop: int) -> list[str]:
    return words.vocabulary.take(words.codes[start:stop]).to_pylist()


def _find_best_window(
    words: TokenizedTexts,
    text_idx: int,
    item_words: list[str],
    hints: Iterable[int],
    search: LeakSearchConfig,
) -> tuple[int, float]:
    """Return the start and similarity of the best item-length window near the hinted offsets.

    Ties go to the earliest window.
    """
    length = len(item_words)
    size = min(len(item_words), search.shingle_words)
    item_shingles = _build_weighted_shingles(item_words, size)
    text_start, text_end = words.offsets[text_idx : text_idx + 2]
    margin = length // 2
    last_start = -length
    best = (0, 0.0)
    for hint in sorted(hints):
        starts = range(max(hint - margin, last_start + 1), hint + margin + 1)
        last_start, region_start = starts.stop - 1, max(starts.start, 0)
        region = _decode_words(
            words,
            text_start + region_start,
            min(text_start + last_start + length, text_end),
        )
        if (
            item_shingles & _build_weighted_shingles(region, size)
        ).total() < search.threshold * item_shingles.total():
            continue
        windows = [
            slice(max(start, 0) - region_start, start + length - region_start)
            for start in starts
        ]
        for window in windows:
            if region[window] == item_words:
                return window.start + region_start, 1.0
        for start, window in zip(starts, windows):
            window_shingles = _build_weighted_shingles(region[window], size)
            intersection = (window_shingles & item_shingles).total()
            similarity = intersection / (
                window_shingles.total() + item_shingles.total() - intersection
            )
            if similarity > best[1]:
                best = max(start, 0), similarity
    return best


class _InMemoryBenchmark:
    """Benchmark held in a task's memory, with one index per window shape and per shingle size."""

    def __init__(
        self, items: Sequence[tuple[int, str]], search: LeakSearchConfig
    ) -> None:
        self._search = search
        self._ids = [item_id for item_id, _ in items]
        self._words = words = split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        self._windows = _build_item_windows(words)
        self._indexes = [
            HammingIndex(fingerprints, search.radius)
            for fingerprints in _prints(words, self._windows)
        ]
        items_by_size = _group_items_by_shingle_size(words, search)
        self._shingles = [
            _ShingleIndex(words, indices, size)
            for size, indices in items_by_size.items()
        ]

    def _candidates(self, words: TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Map each candidate (text, item) pair to the word offsets where the item may start."""
        windows = _build_text_windows(words, self._windows)
        word_to_text = words.owners
        word_to_item = self._words.owners
        candidates = defaultdict(set)
        for starts, fingerprints, index, item_starts in zip(
            windows.values(),
            _prints(words, windows),
            self._indexes,
            self._windows.values(),
        ):
            for probe, entry in index.within_radius(fingerprints):
                start = starts[probe]
                item_start = item_starts[entry]
                text_idx = word_to_text[start]
                item_idx = word_to_item[item_start]
                offset_in_item = item_start - self._words.offsets[item_idx]
                candidates[text_idx, item_idx].add(
                    int(start - words.offsets[text_idx] - offset_in_item)
                )
        for index in self._shingles:
            for item_idx, starts in index.stretches(words, self._search.threshold):
                # The window can start up to one item length before its first shared shingle.
                hints = (
                    starts
                    - words.offsets[word_to_text[starts]]
                    - self._words.counts[item_idx] // 2
                )
                for text_idx, hint in zip(word_to_text[starts], hints.tolist()):
                    candidates[text_idx, item_idx].add(hint)
        return candidates

    def leaks(self, doc_ids: list[int], texts: pa.Array) -> Iterator[tuple]:
        words = split_normalized_words(texts)
        for (text_idx, item_idx), hints in self._candidates(words).items():
            item_words = _decode_words(
                self._words, *self._words.offsets[item_idx : item_idx + 2]
            )
            yield doc_ids[text_idx], self._ids[item_idx], *_find_best_window(
                words, text_idx, item_words, hints, self._search
            )


def _to_record_batch(leaks: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(leaks), pa.struct(_LEAK_FIELDS))
    )


def _find_leaks_by_broadcast(
    rows: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    collected_items = list(map(tuple, items.distinct().collect()))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = None
        for batch in batches:
            benchmark = benchmark or _InMemoryBenchmark(collected_items, search)
            for row_slice in iter_slices(batch["text"]):
                yield _to_record_batch(
                    benchmark.leaks(
                        batch["id"][row_slice].to_pylist(), batch["text"][row_slice]
                    )
                )

    return rows.mapInArrow(scan_batches, _LEAK_SCHEMA)


def _hash_windows(
    texts_df: DataFrame,
    build_windows: Callable[[TokenizedTexts], _Windows],
    group_by_shingle_size: Callable[[TokenizedTexts], dict[int, np.ndarray]],
) -> DataFrame:
    """Return window ``starts``, fingerprints (``prints``) and ``weights`` per ``owner`` and shape.

    Shingles are stored as windows with stride 0 and use plain hashes instead of SimHash. Weights
    are only populated for shingles.
    """

    def hash_slice(
        owner_ids: pa.Array, words: TokenizedTexts
    ) -> Iterator[pa.RecordBatch]:
        windows = build_windows(words)
        word_hashes = words.hashes()[words.codes]
        groups = [
            (*entry, fingerprints, 0)
            for entry, fingerprints in zip(windows.items(), _prints(words, windows))
        ]
        for size, text_indices in group_by_shingle_size(words).items():
            positions = window_starts(words, size, 1, text_indices)
            groups.append(
                (
                    (size, 0),
                    positions,
                    _hash_shingles(word_hashes, size)[positions],
                    _shingle_weights(words, positions, size),
                )
            )
        for shape, starts, fingerprints, weights in groups:
            offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
            relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
            arrays = (
                relative_starts.astype(np.int32),
                fingerprints.view(np.int64),
                weights + np.zeros_like(starts),
            )
            columns = [
                owner_ids,
                *[np.full(len(owner_ids), value, np.int32) for value in shape],
            ]
            columns += [pa.ListArray.from_arrays(offsets, values) for values in arrays]
            names = ["owner", "size", "stride", "starts", "prints", "weights"]
            yield pa.record_batch(columns, names).filter(np.diff(offsets) > 0)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], MIB):
                yield from hash_slice(
                    batch["owner"][row_slice],
                    split_normalized_words(batch["text"][row_slice]),
                )

    return texts_df.mapInArrow(hash_batches, _HASHED_SCHEMA)


def _explode_windows(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.filter("stride > 0").selectExpr(
        "owner",
        "size + stride AS shape",
        "inline(arrays_zip(starts, prints)) AS (start, print)",
    )


def _select_prefix_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """Select each item's rarest shingles for prefix filtering.

    Keeps just enough that a window containing none of them cannot reach the threshold.
    """
    shingles_df = items.filter("stride = 0").selectExpr(
        "owner AS item",
        "size(starts) + size - 1 AS length",
        "inline(arrays_zip(starts, prints, weights)) AS (at, print, weight)",
    )
    with_counts_df = with_group_aggregates(
        shingles_df, "print", "item", uses=(F.sum, lit(1))
    )
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy(desc("uses"), "at"))
    in_prefix = cumulative_weight >= floor(
        F.sum("weight").over(item_window) * threshold
    )
    return pinned(
        with_counts_df.withColumn("needed", in_prefix)
        .filter("needed")
        .select("print", "item", "length")
    )


def _join_candidates(
    texts_df: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return candidate (``owner``, ``item``) pairs with the possible start offsets in ``hints``."""
    items = pinned(
        _hash_windows(
            items,
            _build_item_windows,
            lambda words: _group_items_by_shingle_size(words, search),
        )
    )
    # Safe to collect: window sizes grow geometrically, so there are fewer than a hundred shapes.
    shapes = items.select("size", "stride").distinct().collect()
    window_shapes = [tuple(shape) for shape in shapes if shape.stride]
    shingle_sizes = [size for size, stride in shapes if not stride]
    texts_df = _hash_windows(
        texts_df,
        lambda words: _build_text_windows(words, window_shapes),
        lambda words: dict.fromkeys(shingle_sizes, np.arange(len(words.counts))),
    )
    texts_df = pinned(texts_df.drop("weights"))
    simhash_matches_df = hamming_join(
        _explode_windows(texts_df), _explode_windows(items), search.radius
    )
    hints_df = simhash_matches_df.selectExpr(
        "owner", "indexed_owner AS item", "start - indexed_start AS hint"
    )
    if search.shingle_screen:
        shingles_df = texts_df.filter("stride = 0").selectExpr(
            "owner", "posexplode(prints) AS (start, print)"
        )
        shingle_matches_df = lookup_join(
            shingles_df, _select_prefix_shingles(items, search.threshold), ["print"]
        )
        hints_df = hints_df.union(
            shingle_matches_df.selectExpr("owner", "item", "start - length div 2")
        )
    return pinned(
        hints_df.groupBy("owner", "item").agg(collect_set("hint").alias("hints"))
    )


def _find_leaks_by_join(
    rows: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    row_id = monotonically_increasing_id().alias("owner")
    texts_df = pinned(rows.select(row_id, "*"))
    items = pinned(items.distinct().select(row_id, "*"))
    candidates_df = _join_candidates(texts_df, items, search)
    texts_df = pinned(
        lookup_join(
            texts_df, candidates_df.select("owner").distinct(), ["owner"], "left_semi"
        )
    )
    candidates_df = lookup_join(
        candidates_df, items.toDF("item", "item_id", "passage"), ["item"]
    )

    def score_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded_texts = batch["text"].dictionary_encode()
        words = split_normalized_words(encoded_texts.dictionary)
        passages = split_normalized_words(batch["passage"])
        columns = encoded_texts.indices, batch["id"], batch["item_id"], batch["hints"]
        for row_idx, (text_idx, *ids, hints) in enumerate(
            zip(*[col.to_pylist() for col in columns])
        ):
            item_words = _decode_words(
                passages, *passages.offsets[row_idx : row_idx + 2]
            )
            yield *ids, *_find_best_window(words, text_idx, item_words, hints, search)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(score_candidates(batch[row_slice]))
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    return lookup_join(candidates_df, texts_df, ["owner"]).mapInArrow(
        verify_batches, _LEAK_SCHEMA
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the id, ``item_id``, ``first_word`` and ``similarity`` for each item found in a row.

    Matching ignores case and punctuation. An item shorter than one shingle must occur in full.
    Texts and items that are null or contain no words never match, and items are deduplicated. Every
    copy that reaches the threshold is found, whether verbatim, truncated or edited; ties within a
    text go to the first occurrence. Ids must be integers. Texts are never split, so each must fit
    in a task's memory.
    """
    texts_df = select_id_and_text(docs, id_col, text_col)
    items_df = select_id_and_text(benchmark, item_id_col, item_text_col)
    can_broadcast = measure_size_bytes(items_df) <= search.broadcast_bytes
    scored_df = (_find_leaks_by_broadcast if can_broadcast else _find_leaks_by_join)(
        texts_df, items_df, search
    )
    return pinned(
        scored_df.filter(F.col("similarity") >= search.threshold)
    ).withColumnRenamed("id", id_col)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, and top match's ``item_id`` and ``similarity``.

    Ties go to the lowest item id. ``item_ids`` holds the sorted, distinct ids of all matched items,
    and ``item_count`` is its length. Rows with the same id, including null, are treated as one
    document.
    """
    texts_df = select_id_and_text(docs, id_col, text_col)
    top_match = F.min(struct(-F.col("similarity"), "item_id", "similarity")).alias(
        "worst"
    )
    # Wrap the ids in a struct because collect_set drops nulls.
    all_matches = sort_array(collect_set(struct("item_id"))).alias("every")
    leaks_df = (
        find_leaks(texts_df, benchmark, search, "id")
        .groupBy("id")
        .agg(top_match, all_matches)
    )
    leaks_df = leaks_df.select(
        "id",
        "worst.item_id",
        "worst.similarity",
        F.col("every.item_id").alias("item_ids"),
    )
    item_ids = coalesce("item_ids", array().cast("array<long>"))
    return lookup_join(
        texts_df.select("id"), pinned(leaks_df), ["id"], "left", null_safe=True
    ).select(
        F.col("id").alias(id_col),
        F.col("similarity").isNotNull().alias("contaminated"),
        "item_id",
        "similarity",
        item_ids.alias("item_ids"),
        F.size(item_ids).alias("item_count"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated."""
    leaks_df = find_leaks(
        select_id_and_text(docs, id_col, text_col), benchmark, search, "id"
    )
    wrapped_df = wrap_in_struct(docs, id=column(id_col).cast("long"))
    contaminated_ids_df = pinned(leaks_df.select("id").distinct())
    return lookup_join(
        wrapped_df, contaminated_ids_df, ["id"], "left_anti", null_safe=True
    ).select("row.*")

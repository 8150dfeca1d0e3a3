"""Group near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature over each text's shingles, using universal hash functions. Texts with
   identical shingle sets are deduplicated to one representative.
2. Bucket the representatives by LSH band. Within each bucket, link those whose full signatures are
   similar enough. The connected components of these links are the candidate groups.
3. Within each candidate group, verify links on the full shingle sets. The connected components of
   the verified links are the final groups.

Only step 3 shuffles text, and only for members of candidate groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lit,
    octet_length,
    substring,
    xxhash64,
)

from seasonvar.llm.components import connected_components
from seasonvar.llm.groups import with_group_aggregates
from seasonvar.llm.linking import BLOCK_ROWS, Test, find_links_within_groups
from seasonvar.llm.texts import (
    column,
    select_id_and_text,
    sizes_to_offsets,
    per_text,
    wrap_in_struct,
)
from seasonvar.llm.words import split_on_whitespace
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# DuckDB reference query for each document's connected component, with ASCII lowercasing.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 4, 1) + 1),
        lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

# The odd 64-bit Fibonacci hashing constant, used to combine word hashes into a shingle hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256
# Texts cost more to compare than signatures, so their rows per block are divided by this factor.
_TEXT_COST = 8


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. The band size and signature cutoff are derived from ``miss``, the
    false negative rate allowed for each at the threshold. The rate is far lower for closer pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    miss: float = 1e-5
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def band_rows(self) -> int:
        """The most rows per LSH band that keep the false negative rate within ``miss``."""
        for rows in range(self.hashes, 1, -1):
            if (1 - self.threshold**rows) ** (self.hashes // rows) <= self.miss:
                return rows
        return 1

    @property
    def least_agreement(self) -> int:
        """The highest cutoff on matching hashes with a false negative rate within ``miss``."""
        n, p = self.hashes, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss for probability in binomial_cdf)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_on_whitespace(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        padded = np.insert(
            words.hashes()[words.codes], np.repeat(words.offsets[1:], padding), 0
        )
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = (
                shingles * _HASH_MULTIPLIER + padded[shift : shift + len(shingles)]
            )
        starts = sizes_to_offsets(words.counts + padding)
        sizes = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        sorted_shingles = [
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]
        return [
            np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
            for hashes in sorted_shingles
        ]

    def sketch(self, texts: pa.Array) -> tuple[list, list, list]:
        """Return each text's shingle count, shingle set digest and MinHash signature.

        The signature keeps one byte from the minimum of each multiply-shift hash.
        """
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            2**64, size=self.hashes, dtype=np.uint64
        ) | np.uint64(1)
        shingle_sets = self._shingle_sets(texts)
        signatures = []
        for shingles in shingle_sets:
            min_hashes = np.full(self.hashes, 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                products = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(min_hashes, products.min(axis=0), out=min_hashes)
            signatures.append((min_hashes >> np.uint64(32)).astype(np.uint8).tobytes())
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            signatures,
        )

    def by_signature(self, signatures: Sequence[bytes], min_matches: int) -> Test:
        min_hashes = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            -1, self.hashes
        )
        return (
            lambda index, others: (min_hashes[others] == min_hashes[index]).sum(
                1, dtype=np.int32
            )
            >= min_matches
        )

    def by_shingles(self, texts: Sequence[bytes]) -> Test:
        shingle_to_id = {}
        id_counter = count()
        shingle_sets = []
        for text in texts:
            words = text.lower().split()
            shingles = set(zip(*[words[shift:] for shift in range(self.shingle_words)]))
            shingle_sets.append(
                list(
                    map(
                        shingle_to_id.setdefault, shingles or [tuple(words)], id_counter
                    )
                )
            )
        sizes = np.array(list(map(len, shingle_sets)))
        offsets = sizes_to_offsets(sizes)
        shingle_ids = np.concatenate(shingle_sets)
        threshold = Fraction(str(self.threshold))

        def is_linked(index: int, others: np.ndarray) -> np.ndarray:
            has_shingle = np.zeros(len(shingle_ids), bool)
            has_shingle[shingle_ids[offsets[index] : offsets[index + 1]]] = True
            intersection_sizes = np.add.reduceat(
                has_shingle[shingle_ids], offsets[:-1], dtype=np.int64
            )[others]
            union_sizes = sizes[index] + sizes[others] - intersection_sizes
            return (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )

        return is_linked


def _find_candidate_groups(
    representatives: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Assign a ``group`` to each representative with a signature match in any LSH bucket."""
    band_rows = minhash.band_rows
    min_matches = minhash.least_agreement
    bands = [
        xxhash64(lit(start), substring("signature", start + 1, band_rows))
        for start in range(0, minhash.hashes - band_rows + 1, band_rows)
    ]
    buckets = representatives.select(
        explode(array(*bands)).alias("group"),
        "id",
        lit(minhash.hashes).alias("n_bytes"),
    )
    signatures = representatives.select("id", col("signature").alias("payload"))
    links = find_links_within_groups(
        buckets,
        signatures,
        lambda payloads: minhash.by_signature(payloads, min_matches),
        block_rows,
    )
    members = connected_components(links).selectExpr(
        "stack(2, id, root, root, root) AS (id, group)"
    )
    return pinned(
        members.distinct().join(representatives.select("id", "n_bytes"), "id")
    )


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle has one shingle. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. Null, empty and blank texts have no shingles and are never
    linked. Rows with a null id are never linked and always kept. Rows that share an id are treated
    as one document with the links of all of them. Ids must be integers. Each text must fit in a
    single task and is never truncated.
    """
    rows = select_id_and_text(docs, id_col, text_col)
    sketch_udf = per_text(
        method.sketch, "n_shingles long, digest binary, signature binary"
    )
    sketches = rows.select(
        "id", octet_length("text").alias("n_bytes"), sketch_udf("text").alias("s")
    )
    sketches = pinned(sketches.select("id", "n_bytes", "s.*"))
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")

    exact_links = with_group_aggregates(
        valid_sketches.select("id", "digest"), "digest", "id", root=(F.min, "id")
    )
    representatives = pinned(
        valid_sketches.groupBy("digest")
        .agg(F.min("id"), F.max("n_bytes"), first("signature"))
        .toDF("digest", "id", "n_bytes", "signature")
        .drop("digest")
    )
    texts = rows.filter(col("text").rlike(r"\S")).selectExpr(
        "id", "binary(text) AS payload"
    )
    candidate_groups = _find_candidate_groups(representatives, method, block_rows)
    text_block_rows = max(1, block_rows // _TEXT_COST)
    verified_links = find_links_within_groups(
        candidate_groups, texts, method.by_shingles, text_block_rows
    )

    roots = connected_components(verified_links.union(exact_links.select("id", "root")))
    return sketches.join(roots, "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per group from :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(
        select_id_and_text(docs, id_col, text_col), method, "id"
    )
    duplicate_ids = pinned(groups.filter("NOT kept").select("id"))
    rows = wrap_in_struct(docs, id=column(id_col).cast("long"))
    return lookup_join(rows, duplicate_ids, ["id"], "left_anti").select("row.*")

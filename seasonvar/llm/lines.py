"""Remove near-duplicate lines with an exact set-similarity join.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008), and the bitmap filter from Sandes et al. (2020). None of them causes false negatives.

1. Tokenize each line once into short token hashes, and count their frequency across all lines.
2. Deduplicate identical lines, keeping the first occurrence, and sort its tokens rarest first.
3. Similar lines share a prefix token. Shuffle the prefix entries by token and apply the filters to
   keep the few candidates that have a potential match. This step never shuffles pairs.
4. Verify each candidate against the first candidate for each of its tokens, which resolves large
   clusters of near duplicates.
5. Verify the rest against increasingly large samples of the earlier candidates. A line exits at
   its first match, so templated lines cost a few pairs each, however many there are.

Every step is a DataFrame operation, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seasonvar.llm.groups import with_group_aggregates
from seasonvar.llm.texts import select_id_and_text
from seasonvar.operators.joins import lookup_join, measure_size_bytes
from seasonvar.workspace import persisted, pinned

RARITY_SLOT_BITS = 20

# A token is hot (too frequent for one task) if its slot's count exceeds both _BUSY_USES and
# _HOT_TOKEN_RATIO times the average, or if it exceeds _MAX_TOKEN_COUNT.
_BUSY_USES = 4096
_HOT_TOKEN_RATIO = 64
_MAX_TOKEN_COUNT = 2**20
_BLOCK_ROWS = 1024
# Initial number of candidates to verify against per token, and its growth factor per round.
_INITIAL_CANDIDATE_LIMIT = 32
_GROWTH_FACTOR = 4
# Number of pairs verified per task.
_PAIRS_AT_ONCE = 2**15
# Lines with at least this many tokens get a second 64-bit bitmap.
_LONG_LINE = 56
# A token's sort key is its frequency level followed by this many bits of its hash.
_HASH_BITS = 31
# Other whitespace, and the two uppercase letters that ``lower`` does not map to one fixed letter.
_CHAR_REPLACEMENTS = {**dict.fromkeys("\t\x0b\x0c\r", " "), "Σ": "σ", "İ": "i"}
_LINE_KEYS = ["id", "line_no"]
_ENTRY_COLUMNS = [*_LINE_KEYS, "size", "position", "bitmap", "half_bitmap"]

# DuckDB reference query for line deduplication, with lowercased tokens and a threshold of 0.8.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), tokens AS (
    SELECT (doc_id, line_no) AS place, len(words) AS n, unnest(words) AS token FROM (
        SELECT *, list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
        FROM lines)
), repeats AS (
    SELECT DISTINCT a.place FROM tokens a JOIN tokens b ON a.token = b.token AND b.place < a.place
    WHERE 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
    GROUP BY a.place, b.place, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (place IS NULL), '')
    AS text, count(*)::INTEGER AS n_lines, count(place)::INTEGER AS n_removed
FROM lines LEFT JOIN repeats ON place = (doc_id, line_no) GROUP BY doc_id
"""


def _tokenize_line(col_name: str) -> Column:
    """Split a line into lowercase tokens, keeping duplicates and empty strings between spaces."""
    line = normalized = col(col_name)
    for old, new in _CHAR_REPLACEMENTS.items():
        normalized = replace(normalized, lit(old), lit(new))
    # Few lines contain these characters, and checking for them is much faster than replacing them.
    needs_normalization = reduce(or_, map(line.contains, _CHAR_REPLACEMENTS))
    return split(lower(when(needs_normalization, normalized).otherwise(line)), " ")


def _lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Compute each line's ``digest``, and the ``size`` and short ``hashes`` of its token set.

    Tokens are deduplicated on 64-bit hashes before truncation. Tokens that collide afterwards
    still count separately, so collisions can add candidates but cannot cause false negatives.
    """
    hashes = array_distinct(
        transform(_tokenize_line("line"), lambda token: xxhash64(token))
    )
    hashed_lines = _lines(rows).select(
        *_LINE_KEYS,
        struct(xxhash64("line"), xxhash64(lit(1), "line")).alias("digest"),
        array_remove(hashes, xxhash64(lit(""))).alias("hashes"),
    )
    short_hashes = (
        f"transform(hashes, h -> int(shiftrightunsigned(h, {64 - _HASH_BITS})))"
    )
    return hashed_lines.selectExpr(
        *_LINE_KEYS, "digest", "size(hashes) AS size", f"{short_hashes} AS hashes"
    )


def _quantize_count(uses: Column) -> Column:
    """Quantize a count to a seven-bit logarithmic scale."""
    return ceil(log2(uses + 1) * 2)


def _compute_frequency_levels(hashed_lines: DataFrame, slot_bits: int) -> DataFrame:
    """Return one row with frequency ``levels`` per hash slot and the hot cutoff ``last_rare``.

    Token order does not affect the matches. Counting by slot keeps ``levels`` at a fixed size, so
    each line's tokens can be sorted locally, without a shuffle.
    """
    tokens = hashed_lines.select(explode("hashes").alias("hash"))
    slots = tokens.selectExpr(f"bigint(hash & {2**slot_bits - 1}) AS slot")
    counts = (
        slots.union(hashed_lines.sparkSession.range(2**slot_bits))
        .groupBy("slot")
        .count()
    )
    frequency = col("count") - 1
    sorted_slots = sort_array(
        collect_list(col("slot") * 128 + _quantize_count(frequency))
    )
    hot_threshold = least(
        greatest(avg(frequency) * _HOT_TOKEN_RATIO, lit(_BUSY_USES)),
        lit(_MAX_TOKEN_COUNT),
    )
    levels = transform(sorted_slots, lambda packed: shiftleft(packed % 128, _HASH_BITS))
    return pinned(
        counts.agg(
            levels.alias("levels"), _quantize_count(hot_threshold).alias("last_rare")
        )
    )


def _build_signatures(
    hashed_lines: DataFrame,
    frequency_levels: DataFrame,
    slot_bits: int,
    share: Fraction,
) -> DataFrame:
    """Return one row per line with the size, bitmaps and prefix that the filters need.

    Each token flips one bit of ``bitmap``. Half of the tokens also flip one bit of ``half_bitmap``.
    """
    # Non-nullable keys are sorted as primitives rather than boxed objects.
    sorted_keys = f"sort_array(transform(hashes, h -> coalesce(levels[h & {2**slot_bits - 1}], 0L) | h))"
    max_unmatched = (
        f"bigint(size) * {share.denominator - share.numerator} div {share.denominator}"
    )
    # The shift only uses the lowest six bits of the hash.
    flip_bit = "bits ^ shiftleft(1L, h)"
    flip_half_bit = f"if(h < {2 ** (_HASH_BITS - 1)}, {flip_bit}, bits)"
    bitmap_expr = "aggregate(hashes, 0L, (bits, h) -> {})".format
    return hashed_lines.withColumn(
        "levels", frequency_levels.select("levels").scalar()
    ).selectExpr(
        *_LINE_KEYS,
        "size",
        f"{bitmap_expr(flip_bit)} AS bitmap",
        f"if(size < {_LONG_LINE}, 0L, {bitmap_expr(flip_half_bit)}) AS half_bitmap",
        f"slice({sorted_keys}, 1, int({max_unmatched}) + 1) AS prefix",
    )


def _find_exact_duplicates(hashed_lines: DataFrame) -> DataFrame:
    """Return the keys of lines identical to an earlier line, compared by 128-bit hash."""
    digests = hashed_lines.select("digest", struct(*_LINE_KEYS).alias("place"))
    # Most lines are unique, and counting short hashes filters them out at a fraction of the cost.
    short_hash = xxhash64("digest")
    duplicate_hashes = (
        digests.groupBy(short_hash.alias("short"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    digests = pinned(
        lookup_join(
            digests, pinned(duplicate_hashes), {"short": short_hash}, "left_semi"
        )
    )
    first_occurrences = pinned(
        digests.groupBy("digest").agg(F.min("place").alias("first"))
    )
    occurrences = lookup_join(digests, first_occurrences, ["digest"])
    return pinned(occurrences.filter("place != first").select("place.*"))


def _candidate_pair_condition(
    share: Fraction, size: str = "{}.size", position: str = "{}.position"
) -> Column:
    """Build the bitmap, length and positional filters for prefix entries ``a`` and ``b``.

    A true match passes them at its first shared token. ``size`` and ``position`` are SQL templates
    that read those values from either entry.
    """
    p, q = share.numerator, share.denominator
    a_size, b_size = map(size.format, "ab")
    a_pos, b_pos = map(position.format, "ab")
    total_size = f"(bigint({a_size}) + {b_size})"
    bitmap_xor = "(a.bitmap ^ b.bitmap)"
    half_xor = "(a.half_bitmap ^ b.half_bitmap)"
    hamming_distance = f"(bit_count({half_xor}) + bit_count({half_xor} ^ {bitmap_xor}))"
    return expr(
        f"""bit_count({bitmap_xor}) * {q + p}L <= {total_size} * {q - p}
        AND least({a_size}, {b_size}) * {q}L >= greatest({a_size}, {b_size}) * {p}L
        AND least({a_size} - {a_pos}, {b_size} - {b_pos}) * {q + p}L >= {total_size} * {p}
        AND (least({a_size}, {b_size}) < {_LONG_LINE} OR {hamming_distance} * {q + p}L <= {total_size} * {q - p})"""
    )


def _find_candidates(
    signatures: DataFrame, max_rare_level: int, share: Fraction
) -> DataFrame:
    """Return prefix entries that pass the filters with another line, plus all hot-token entries.

    Hot tokens bypass the join to avoid skew. The rest go through a self semi-join, which reuses one
    shuffle for both sides and stops at an entry's first match. That shuffle is by far the largest,
    and every numeric field takes eight bytes per row, so four small values are packed in two longs.
    """
    min_hot_key = max_rare_level + 1 << _HASH_BITS
    low_mask = 2**32 - 1
    entries = signatures.select("*", posexplode("prefix").alias("position", "key"))
    rare_entries, hot_entries = (
        entries.filter(f"key {op} {min_hot_key}").selectExpr(
            "id",
            "shiftleft(bigint(position), 32) | line_no AS position_line",
            f"shiftleft(bigint(size), 32) | key & {2**_HASH_BITS - 1} AS size_key",
            "bitmap",
            "half_bitmap",
        )
        for op in ("<", ">=")
    )
    size = "shiftright({}.size_key, 32)"
    position = "shiftright({}.position_line, 32)"
    same_token = expr(f"a.size_key & {low_mask} = b.size_key & {low_mask}")
    different_line = expr(
        f"a.id != b.id OR a.position_line & {low_mask} != b.position_line & {low_mask}"
    )
    join_condition = (
        same_token & _candidate_pair_condition(share, size, position) & different_line
    )
    rare_entries = rare_entries.alias("a").join(
        rare_entries.alias("b").hint("merge"), join_condition, "left_semi"
    )
    unpacked = (
        rare_entries.union(hot_entries)
        .alias("found")
        .selectExpr(
            "*",
            f"int(size_key & {low_mask}) AS key",
            f"int(position_line & {low_mask}) AS line_no",
            f"int({size.format('found')}) AS size",
            f"int({position.format('found')}) AS position",
        )
    )
    return pinned(unpacked.select("key", struct(*_ENTRY_COLUMNS).alias("entry")))


def _find_duplicates_and_candidates(
    rows: DataFrame, slot_bits: int, share: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicates, and the near-duplicate candidates among the remaining lines.

    The hashes are persisted rather than pinned because a cache can be released immediately. This
    frees their disk space before the prefix entries are shuffled.
    """
    with persisted(_hash_lines(rows), "DISK_ONLY") as hashed_lines:
        non_blank = hashed_lines.filter("size > 0")
        frequency_levels = _compute_frequency_levels(non_blank, slot_bits)
        exact_duplicates = _find_exact_duplicates(non_blank)
        unique_lines = lookup_join(
            non_blank.drop("digest"), exact_duplicates, _LINE_KEYS, "left_anti"
        )
        signatures = pinned(
            _build_signatures(unique_lines, frequency_levels, slot_bits, share)
        )
    return exact_duplicates, _find_candidates(
        signatures, frequency_levels.select("last_rare").first()[0], share
    )


def _matched(pairs: DataFrame, share: Fraction) -> DataFrame:
    """Return keys whose ``line`` is similar to an ``other_line``, comparing tokens, not hashes."""
    tokens = {
        name: array_remove(_tokenize_line(name), "") for name in ("line", "other_line")
    }
    counts = pairs.withColumns(tokens).selectExpr(
        *_LINE_KEYS,
        "bigint(size(array_intersect(line, other_line))) AS common",
        "bigint(size(array_union(line, other_line))) AS either",
    )
    is_similar = (
        f"common > 0 AND common * {share.denominator} >= either * {share.numerator}"
    )
    # Filtering the pairs directly would tokenize each line again for every reference to its tokens.
    match_flags = counts.groupBy(*_LINE_KEYS).agg(expr(f"any({is_similar}) AS alike"))
    return match_flags.filter("alike").drop("alike")


def _candidate_pairs(meetings: DataFrame, share: Fraction) -> DataFrame:
    """Return distinct line key pairs where entry ``b`` precedes ``a`` and passes the filters."""
    is_earlier = expr("(b.id, b.line_no) < (a.id, a.line_no)")
    pairs = meetings.filter(_candidate_pair_condition(share) & is_earlier).selectExpr(
        "a.id", "a.line_no", "b.id AS other_id", "b.line_no AS other_line_no"
    )
    return pinned(pairs.distinct())


def _verify_pairs(pairs: DataFrame, texts: DataFrame, share: Fraction) -> DataFrame:
    """Return the keys of lines that meet the similarity threshold in at least one of their pairs."""
    line_keys = pairs.selectExpr(
        "stack(2, id, line_no, other_id, other_line_no) AS (id, line_no)"
    )
    texts = pinned(lookup_join(texts, line_keys.distinct(), _LINE_KEYS, "left_semi"))
    other_texts = texts.toDF("other_id", "other_line_no", "other_line")
    size_bytes = measure_size_bytes(texts)
    pairs = lookup_join(
        pairs, other_texts, ["other_id", "other_line_no"], known_bytes=size_bytes
    )
    pairs = lookup_join(pairs, texts, _LINE_KEYS, known_bytes=size_bytes)
    return pinned(_matched(pairs, share))


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    """Group ``line_keys`` by document and collect the line numbers into ``numbers``."""
    return pinned(
        line_keys.groupBy("id").agg(expr("collect_set(int(line_no)) AS numbers"))
    )


def _lookup_lines(rows: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the ``line`` for each key, splitting only the documents that are referenced."""
    lines = lookup_join(rows, _collect_line_numbers(line_keys), ["id"]).selectExpr(
        "id", "numbers", r"split(text, '\n') AS lines"
    )
    selected_lines = "inline(transform(numbers, n -> struct(bigint(n) AS line_no, get(lines, n) AS line)))"
    return lines.selectExpr("id", selected_lines).filter("line IS NOT NULL")


def _find_near_duplicates(
    rows: DataFrame, candidates: DataFrame, share: Fraction
) -> DataFrame:
    """Return the keys of candidate lines that are similar to an earlier candidate."""
    texts = pinned(
        _lookup_lines(rows, candidates.select("entry.id", "entry.line_no")).distinct()
    )

    entries = pinned(
        with_group_aggregates(
            candidates, "key", "entry", first=(F.min, "entry"), n=(F.sum, lit(1))
        )
    )
    pending = entries.filter("entry != first").selectExpr(
        "key", "n", "entry AS a", "first AS b"
    )
    # Pseudo-random rank among the token's candidates. A line uses the same hash for all its tokens.
    rank_expr = f"bigint(n * (hash(entry.id, entry.line_no) / {2**32} + 0.5)) AS seat"
    ranked = entries.selectExpr(
        "key", "entry AS b", rank_expr, f"seat div {_BLOCK_ROWS} AS block"
    )
    join_keys = {name: col(f"a.{name}") for name in _LINE_KEYS}
    duplicates = texts.select(*_LINE_KEYS).limit(0)
    entry_pairs = pending
    start = 0
    stop = _INITIAL_CANDIDATE_LIMIT
    while True:
        pairs = _candidate_pairs(entry_pairs, share)
        if num_partitions := math.ceil(pairs.count() / _PAIRS_AT_ONCE):
            matched = _verify_pairs(pairs.repartition(num_partitions), texts, share)
            pending = lookup_join(pending, matched, join_keys, "left_anti")
            duplicates = duplicates.union(matched)
        pending = pinned(pending.filter(col("n") > start).drop("b"))
        if pending.isEmpty():
            return duplicates
        # Join each pending entry to this round's ranks, by block to spread the work across tasks.
        blocks = f"sequence({start // _BLOCK_ROWS}, (least(n, {stop}) - 1) div {_BLOCK_ROWS})"
        probes = pending.selectExpr("key", f"explode({blocks}) AS block", "a")
        entry_pairs = probes.join(
            ranked.filter(f"seat >= {start} AND seat < {stop}"), ["key", "block"]
        )
        start, stop = stop, stop * _GROWTH_FACTOR


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    slot_bits: int = RARITY_SLOT_BITS,
) -> DataFrame:
    """Return each row's id, its text with duplicate lines removed, ``n_lines`` and ``n_removed``.

    Lines are lowercased and split on ASCII whitespace into token sets. A line is removed if its
    Jaccard similarity to an earlier line (by id and line number) is at least ``threshold``, even if
    that line is also removed. Blank lines are kept, and a null text counts as one empty line. Rows
    with a null id pass through unchanged and are never compared. Rows that share an id are treated
    as one document: a line number is removed from all of them or from none. Ids must be integers.
    Each text must fit in a single task and is never truncated. Token frequencies are counted in
    ``2**slot_bits`` hash slots; increase ``slot_bits`` for larger vocabularies.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    share = Fraction(str(threshold))
    rows = select_id_and_text(docs, id_col, text_col)
    rows_with_id = rows.filter("id IS NOT NULL")
    exact_duplicates, candidates = _find_duplicates_and_candidates(
        rows_with_id, slot_bits, share
    )
    lines_to_remove = _collect_line_numbers(
        exact_duplicates.union(_find_near_duplicates(rows_with_id, candidates, share))
    )

    split_docs = lookup_join(rows, lines_to_remove, ["id"], "left").selectExpr(
        "id",
        "text",
        "numbers",
        r"octet_length(text) - octet_length(replace(text, '\n', '')) + 1 AS n_lines",
        r"if(numbers IS NULL, NULL, split(text, '\n')) AS lines",
    )
    kept_line_numbers = expr("array_except(sequence(0, n_lines - 1), numbers)")
    deduplicated_text = array_join(
        transform("kept", lambda line_no: col("lines")[line_no]), "\n"
    )
    return split_docs.withColumn("kept", kept_line_numbers).select(
        col("id").alias(id_col),
        coalesce(deduplicated_text, "text").alias(text_col),
        "n_lines",
        coalesce(col("n_lines") - array_size("kept"), lit(0)).alias("n_removed"),
    )

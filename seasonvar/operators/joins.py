"""Skew-tolerant joins between a large fact table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, shiftrightunsigned, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from seasonvar.functions.names import quoted
from seasonvar.workspace import pinned

MIB = 1024 * 1024

# Broadcast threshold for each size hint the caller can give for the lookup table.
BROADCAST_BYTES = {"auto": 64 * MIB, "small": 256 * MIB, "large": 0}

_WORD_BYTES = 8
_NUM_HASH_SLOTS = 65_536
_NUM_ROW_SHARES = 4_096
# The Bloom filter has at most 2**_FILTER_BITS 64-bit words. Each key sets three bits in one word.
_FILTER_BITS = 20
# At 16 keys per word, the filter still rejects about five in six non-matching fact rows.
MAX_BLOOM_FILTER_KEYS = 16 << _FILTER_BITS

JoinKeys = Sequence[str] | Mapping[str, Column]


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType):
        item_size = _size_sql("_item", data_type.elementType)
        total_size = f"aggregate({expr}, 0, (_size, _item) -> _size + {item_size})"
        payload_size = (
            f"array_size({expr}) * {item_size}" if item_size.isdigit() else total_size
        )
    elif isinstance(data_type, MapType):
        accessors = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        payload_size = " + ".join(
            _size_sql(f"{f}({expr})", ArrayType(t)) for f, t in accessors.items()
        )
    elif isinstance(data_type, StructType) and data_type.fields:
        payload_size = " + ".join(
            _size_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in data_type
        )
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({payload_size}, 0)"


def measure_size_bytes(df: DataFrame) -> int:
    """Return the in-memory size of ``df``, measured from its rows rather than from file sizes."""
    row_size = " + ".join(
        _size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"sum({_WORD_BYTES} + {row_size})").collect()[0][0] or 0


def _can_broadcast(lookup: DataFrame, size: str, known_bytes: int | None) -> bool:
    if size not in BROADCAST_BYTES:
        raise ValueError(
            f"Unknown size {size!r}; use one of {', '.join(BROADCAST_BYTES)}."
        )
    threshold = lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if size == "large" or (size == "auto" and threshold.startswith("-")):
        return False
    return (
        measure_size_bytes(lookup) if known_bytes is None else known_bytes
    ) <= BROADCAST_BYTES[size]


def _build_join_condition(
    left_keys: Sequence[Column], right_keys: Sequence[str], null_safe: bool
) -> Column:
    key_pairs = zip(left_keys, map(col, right_keys))
    return reduce(
        and_, [a.eqNullSafe(b) if null_safe else a == b for a, b in key_pairs]
    )


def _slot(hash_col: str) -> Column:
    return F.expr(f"pmod({hash_col}, {_NUM_HASH_SLOTS}) AS _slot")


def _find_skewed_slots(facts: DataFrame) -> DataFrame:
    """Return the hash slots with over ``1 / _NUM_ROW_SHARES`` of the rows, and their salt counts.

    The result has fewer than ``_NUM_ROW_SHARES`` rows regardless of the data.
    """
    slot_counts = pinned(facts.groupBy(_slot("_fact_hash")).count())
    total_rows = slot_counts.agg(F.sum("count")).scalar()
    num_salts = ceil(col("count") / total_rows * _NUM_ROW_SHARES).cast("int")
    return slot_counts.select("_slot", num_salts.alias("_splits")).filter("_splits > 1")


def _with_salt_counts(
    df: DataFrame, hash_col: str, skewed_slots: DataFrame
) -> DataFrame:
    joined = df.select("*", _slot(hash_col)).join(
        broadcast(skewed_slots), "_slot", "left"
    )
    return joined.drop("_slot").fillna(1, ["_splits"])


def _alias_join_keys(
    lookup: DataFrame, on: JoinKeys
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the lookup with unambiguous key aliases, and the fact-side expression per alias."""
    key_exprs = on if isinstance(on, Mapping) else {name: col(name) for name in on}
    keys = {
        f"_lookup_key_{index}": expr for index, expr in enumerate(key_exprs.values())
    }
    return lookup.withColumnsRenamed(dict(zip(key_exprs, keys))), keys


def _broadcast_join(
    facts: DataFrame, lookup: DataFrame, on: JoinKeys, how: str, null_safe: bool
) -> DataFrame:
    lookup, keys = _alias_join_keys(lookup, on)
    condition = _build_join_condition(list(keys.values()), list(keys), null_safe)
    return facts.join(broadcast(lookup), condition, how).drop(*keys)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: JoinKeys, how: str, null_safe: bool
) -> DataFrame:
    lookup, keys = _alias_join_keys(lookup, on)
    fact_keys = {f"_fact_key_{index}": expr for index, expr in enumerate(keys.values())}
    # Cast to the lookup's key types: equal values only hash equally if their types match.
    cast_keys = [
        col(a).try_cast(lookup.schema[b].dataType) for a, b in zip(fact_keys, keys)
    ]
    facts = facts.withColumns(fact_keys).withColumn("_fact_hash", xxhash64(*cast_keys))
    lookup = lookup.withColumn("_lookup_hash", xxhash64(*keys))
    skewed_slots = _find_skewed_slots(facts)

    # Salting by input partition also spreads duplicate rows, and is stable across task retries.
    salted_facts = _with_salt_counts(facts, "_fact_hash", skewed_slots).selectExpr(
        "*", "spark_partition_id() % _splits AS _fact_salt"
    )
    replicated_lookup = _with_salt_counts(
        lookup, "_lookup_hash", skewed_slots
    ).selectExpr("*", "explode(sequence(0, _splits - 1)) AS _lookup_salt")
    # Put the hash first so that the sort rarely has to compare the join keys themselves.
    condition = F.expr("_fact_hash = _lookup_hash AND _fact_salt = _lookup_salt")
    condition &= _build_join_condition(list(map(col, fact_keys)), list(keys), null_safe)
    joined = salted_facts.drop("_splits").join(
        replicated_lookup.drop("_splits").hint("merge"), condition, how
    )
    temp_cols = ("_fact_hash", "_fact_salt", "_lookup_hash", "_lookup_salt")
    return joined.drop(*temp_cols, *keys, *fact_keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    size: str = "auto",
    null_safe: bool = False,
    known_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, returning the fact columns and the lookup's non-key columns.

    ``on`` lists shared join keys, or maps each key column of the lookup to an expression over the
    facts. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The lookup is broadcast if its measured size is within ``BROADCAST_BYTES[size]``. Otherwise both
    sides are shuffled in a salted join: a skewed key's rows are spread over a number of tasks
    proportional to their count, and its lookup rows are replicated to each. This requires counting
    the facts, so streams are joined per micro-batch. For a lookup that is used repeatedly, pass the
    result of :func:`measure_size_bytes` as ``known_bytes``.
    """
    join_fn = (
        _broadcast_join if _can_broadcast(lookup, size, known_bytes) else _salted_join
    )
    return join_fn(facts, lookup, on, how, null_safe)


def flag_possible_matches(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if the row's key is absent from ``lookup``.

    The facts are not shuffled: only a Bloom filter of bounded size is broadcast. Its false positive
    rate is below 1% for up to four million keys, and rises beyond that. The key columns must have
    the same types on both sides.
    """
    key_hash = xxhash64(*map(quoted, on)).alias("_hash")
    word_index = shiftrightunsigned("_hash", 64 - _FILTER_BITS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
    )
    bloom_filter = (
        lookup.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.expr(f"bit_or({bitmask}) _bits"))
    )
    probed = facts.select("*", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed.withColumn(flag_col, might_match).drop("_hash", "_word", "_bits")

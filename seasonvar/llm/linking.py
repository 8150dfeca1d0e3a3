"""Find links within candidate groups without materializing all pairs or collecting a whole group.

Each group is hash-partitioned into blocks of bounded size, and a task finds the connected
components within a block. A few members of the group, the pivots, are replicated to every block.
Members connected to the main pivot are already in the same component, so they need no comparison
across blocks. Only the remaining members, flagged ``loose``, are then compared with every block. A
large cluster of near duplicates therefore takes one pass, and no link that would change a component
is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from seasonvar.llm.groups import with_group_aggregates
from seasonvar.llm.texts import MIB, map_rows
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

BLOCK_BYTES = 4 * MIB
BLOCK_ROWS = 1024
_NUM_PIVOTS = 8

# Takes one member's index and an array of other indices, and returns a mask of the linked ones.
Test = Callable[[int, np.ndarray], np.ndarray]
ComparatorFactory = Callable[[Sequence[bytes]], Test]


def _find_roots(indices: Sequence[int], is_linked: Test) -> dict[int, int]:
    """Map each index to the first index in its connected component."""
    roots, unvisited = {}, np.asarray(indices)
    while len(unvisited):
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier:
            member = frontier.pop()
            roots[member] = root
            if len(unvisited):
                is_neighbor = is_linked(member, unvisited)
                frontier += unvisited[is_neighbor].tolist()
                unvisited = unvisited[~is_neighbor]
    return roots


def _link_within_cells(
    cells: DataFrame, comparator_factory: ComparatorFactory
) -> DataFrame:
    """Find each member's component ``root`` within its ``cell``.

    In multi-block groups, ``loose`` flags members that are not connected to the main pivot.
    ``guest`` marks the replicas of a pivot outside its own block.
    """

    def link_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, group, num_blocks), members in groupby(rows, key=itemgetter(0, 1, 2)):
            ids, is_pivot, is_replica, payloads = zip(
                *dict.fromkeys(row[3:] for row in members)
            )
            is_linked = comparator_factory(payloads)
            roots = _find_roots(range(len(ids)), is_linked)
            # Choose the main pivot from links between pivots only, so that all blocks agree on it.
            pivot_component_sizes = Counter(
                _find_roots(np.flatnonzero(is_pivot), is_linked).values()
            )
            main_root = (
                roots[pivot_component_sizes.most_common(1)[0][0]]
                if pivot_component_sizes
                else None
            )
            for member, root in roots.items():
                if num_blocks > 1 and not is_replica[member]:
                    yield ids[member], ids[
                        root
                    ], group, num_blocks, root != main_root, payloads[member]
                elif member != root:
                    yield ids[member], ids[root], group, num_blocks, None, None

    keys = ["cell", "group", "blocks"]
    partitioned = cells.select(*keys, "id", "pivot", "guest", "payload").repartition(
        "cell", "group"
    )
    schema = "id long, root long, group long, blocks int, loose boolean, payload binary"
    return map_rows(
        partitioned.sortWithinPartitions(*keys, "id"), link_partition, schema
    )


def _hash_bucket(num_buckets_col: str, salt: str) -> Column:
    return pmod(xxhash64("group", "id", lit(salt)), num_buckets_col).cast("int")


def find_links_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparator_factory: ComparatorFactory,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``id``-``root`` edges that span the components the comparator finds in each group.

    ``members`` has ``group``, ``id`` and the payload size ``n_bytes``, and is read twice.
    ``payloads`` has ``id`` and the binary ``payload``, and is read once. Each block holds about
    ``block_rows`` members or ``BLOCK_BYTES``, whichever limit is reached first.
    """

    def effective_bytes(size: Column) -> Column:
        return greatest(size, lit(BLOCK_BYTES // block_rows)).cast("long")

    def count_blocks(total_bytes_col: str) -> Column:
        return ceil(col(total_bytes_col) / BLOCK_BYTES).cast("int")

    aggregates = {
        "size": (F.sum, lit(1)),
        "load": (F.sum, effective_bytes(col("n_bytes"))),
    }
    sized_members = with_group_aggregates(members, "group", "id", **aggregates).filter(
        "size > 1"
    )
    sized_members = sized_members.withColumn(
        "blocks", least(count_blocks("load"), col("size")).cast("int")
    )
    is_pivot = (col("blocks") > 1) & (_hash_bucket("size", "pivot") < _NUM_PIVOTS)
    sized_members = pinned(
        sized_members.select("group", "id", "blocks", is_pivot.alias("pivot"))
    )

    own_block = _hash_bucket("blocks", "block")
    all_blocks = expr("sequence(0, blocks - 1)")
    target_cells = when(col("pivot"), all_blocks).otherwise(array(own_block))
    cells = lookup_join(payloads, sized_members, ["id"]).withColumn(
        "cell", explode(target_cells)
    )
    block_links = pinned(
        _link_within_cells(
            cells.withColumn("guest", col("cell") != own_block), comparator_factory
        )
    )
    if block_links.filter("loose").isEmpty():
        return block_links.select("id", "root")

    loose_bytes = when(col("loose"), effective_bytes(length("payload"))).otherwise(0)
    multi_block = with_group_aggregates(
        block_links.filter("loose IS NOT NULL"),
        "group",
        "id",
        load=(F.sum, loose_bytes),
    )
    multi_block = multi_block.filter("load > 0").withColumn(
        "loose_blocks", count_blocks("load")
    )
    own_loose_block = _hash_bucket("loose_blocks", "loose")
    member_cells = transform(
        expr("sequence(0, loose_blocks - 1)"),
        lambda loose_block: xxhash64(loose_block, own_block),
    )
    loose_cells = transform(all_blocks, lambda block: xxhash64(own_loose_block, block))
    target_cells = when(col("loose"), array_union(member_cells, loose_cells)).otherwise(
        member_cells
    )
    cross_block_cells = multi_block.withColumn(
        "cell", explode(target_cells)
    ).withColumns({"blocks": lit(1), "pivot": lit(False), "guest": lit(False)})
    return block_links.select("id", "root").union(
        _link_within_cells(cross_block_cells, comparator_factory).select("id", "root")
    )

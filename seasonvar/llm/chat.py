"""Pack conversations into token prefix trees so that shared opening turns are trained on once.

Sorting conversations by their turns puts them in depth-first order of their prefix tree, and
spreads a hot prefix across as many partitions as needed. Adjacent conversations are then merged into
trees of bounded size. A tree's position ids and attention intervals let a model compute the same
output for each token as it would for the standalone conversation.

A turn is formatted as ``<|im_start|>``, its role, a newline, its text, ``<|im_end|>`` and a newline.
The two special tokens take the ids immediately after the last vocabulary id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice, takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from seasonvar.llm.bpe import BytePairCodec
from seasonvar.llm.texts import MIB, column, map_rows, clean_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, stop: int, parent: int,
        attends_to: array<struct<start: int, stop: int>>>>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
_TREE_BATCH_SIZE = 64
_BATCH_CHARS = 12 * MIB

_SPECIAL_TOKEN_PREFIX = re.compile(r"<(\\*)\|")
_ESCAPED_SPECIAL_TOKEN_PREFIX = re.compile(r"<\\(\\*)\|")

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Insert a backslash into every ``<|``, including those that are already escaped."""
    return _SPECIAL_TOKEN_PREFIX.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_SPECIAL_TOKEN_PREFIX.sub(r"<\1|", text)


class _TokenizedTurn(NamedTuple):
    ids: np.ndarray
    learned: np.ndarray


class _ConversationTree:
    """Prefix tree built incrementally from conversations added in depth-first order."""

    def __init__(self) -> None:
        self.size = 0
        self.conversations: list[tuple[int, int]] = []
        self._nodes: list[tuple[int, int, int | None, list[tuple[int, int]]]] = []
        self._columns: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._branch: list[tuple[Turn, int]] = []

    def shared(self, turns: Sequence[Turn]) -> int:
        """Return the number of leading turns shared with the last conversation added."""
        return len(
            list(takewhile(bool, (a == b for a, (b, _) in zip(turns, self._branch))))
        )

    def add(
        self,
        conv_id: int,
        turns: Sequence[Turn],
        tokens_by_turn: dict[Turn, _TokenizedTurn],
    ) -> None:
        del self._branch[self.shared(turns) :]
        for turn in turns[len(self._branch) :]:
            parent, ancestors = (self._branch[-1][1] if self._branch else None), []
            if parent is not None:
                start, stop, _, parent_ancestors = self._nodes[parent]
                adjacent = bool(parent_ancestors) and parent_ancestors[-1][1] == start
                last_interval = (parent_ancestors[-1][0] if adjacent else start, stop)
                ancestors = [
                    *(parent_ancestors[:-1] if adjacent else parent_ancestors),
                    last_interval,
                ]
            ids, loss_mask = tokens_by_turn[turn]
            prefix_len = sum(stop - start for start, stop in ancestors)
            self._columns.append(
                (
                    ids,
                    np.arange(prefix_len, prefix_len + len(ids), dtype=np.int32),
                    loss_mask,
                )
            )
            self._branch.append((turn, len(self._nodes)))
            self._nodes.append((self.size, self.size + len(ids), parent, ancestors))
            self.size += len(ids)
        self.conversations.append((conv_id, self._branch[-1][1]))

    def row(self) -> tuple:
        return (
            *map(np.concatenate, zip(*self._columns)),
            self._nodes,
            self.conversations,
        )


def _tokenize_turns(
    turns: set[Turn], codec: BytePairCodec
) -> dict[Turn, _TokenizedTurn]:
    """Tokenize each turn's text separately from its template so the loss covers exactly the text."""
    parts = [
        part for role, text in turns for part in (f"{quote(role)}\n", escape(text))
    ]
    encoded = (
        ids.values.to_numpy() for ids in codec.encode_texts(pa.array(["\n", *parts]))
    )
    prefix = [codec.size]
    suffix = [codec.size + 1, *next(encoded)]
    tokens_by_turn = {}
    for turn, header, body in zip(turns, encoded, encoded):
        ids = np.concatenate([prefix, header, body, suffix]).astype(np.int32)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[1 + len(header) : -len(suffix)] = turn[0] == LOSS_ROLE
        tokens_by_turn[turn] = _TokenizedTurn(ids, loss_mask)
    return tokens_by_turn


def _batch_conversations(
    rows: Iterator[tuple],
) -> Iterator[list[tuple[int, list[Turn]]]]:
    """Group conversations into batches of bounded size to be tokenized together."""
    batch, num_chars = [], 0
    for conv_id, turns in rows:
        batch.append((conv_id, [(turn["role"], turn["text"]) for turn in turns]))
        num_chars += sum(len(turn["text"]) + len(TURN_START) for turn in turns)
        if num_chars >= _BATCH_CHARS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def build_conversation_trees(
    turns_df: DataFrame,
    codec: BytePairCodec,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Build prefix trees from one input row per turn, returning one ``TREE_SCHEMA`` row per tree.

    Each node is a turn. Its tokens attend to the ancestor intervals in ``attends_to``, and causally
    within the node. ``loss_mask`` covers the assistant's text. When a tree is full, the next one
    repeats the shared turns. A conversation longer than ``max_tokens`` is kept intact in its own
    tree.

    Null roles and texts are treated as empty. Turns are ordered by ``order_col`` (nulls last), then
    by role and text; duplicate rows become repeated turns. Rows with a null id form one
    conversation. Each conversation is a single training example and must fit in a task's memory.
    Ids must be integers.
    """
    order = column(order_col)
    turn = struct(
        order.isNull(),
        order,
        clean_text(role_col).alias("role"),
        clean_text(text_col).alias("text"),
    )
    keyed_df = turns_df.select(
        column(id_col).cast("long").alias("conv_id"), turn.alias("turn")
    )
    sorted_turns = transform(
        sort_array(collect_list("turn")),
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    conversations_df = keyed_df.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    path = array_join(transform("turns", lambda turn: F.hex(xxhash64(turn))), " ")
    sorted_df = (
        conversations_df.withColumn("path", path)
        .orderBy("path", "conv_id")
        .drop("path")
    )

    def build_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        tree = _ConversationTree()
        for batch in _batch_conversations(rows):
            tokens_by_turn = _tokenize_turns(
                {turn for _, turns in batch for turn in turns}, codec
            )
            for conv_id, turns in batch:
                num_shared = tree.shared(turns)
                num_new_tokens = sum(
                    len(tokens_by_turn[turn].ids)
                    for turn in islice(turns, num_shared, None)
                )
                exceeds_token_limit = (
                    num_new_tokens and tree.size + num_new_tokens > max_tokens
                )
                at_conversation_limit = len(tree.conversations) == max_conversations
                if tree.size and (
                    not num_shared or exceeds_token_limit or at_conversation_limit
                ):
                    yield tree.row()
                    tree = _ConversationTree()
                tree.add(conv_id, turns, tokens_by_turn)
        if tree.size:
            yield tree.row()

    return map_rows(sorted_df, build_trees, TREE_SCHEMA, _TREE_BATCH_SIZE)


def _decode_path(
    ids: np.ndarray, loss_mask: np.ndarray, codec: BytePairCodec
) -> tuple[list, str, str]:
    starts, ends = (np.flatnonzero(ids == codec.size + marker) for marker in (0, 1))
    loss_spans = np.flatnonzero(
        np.diff(loss_mask, prepend=False, append=False)
    ).reshape(-1, 2)
    spans = [
        *zip(starts + 1, ends),
        *zip(ends + 1, [*starts[1:], len(ids)]),
        *loss_spans,
    ]
    id_lists = pa.array(
        [ids[start:stop] for start, stop in spans], pa.list_(pa.int32())
    )
    decoded = iter(codec.decode_lists(id_lists).cast(pa.string()).to_pylist())
    contents = list(islice(decoded, len(starts)))
    separators = list(islice(decoded, len(starts)))
    parts = [turn.partition("\n") for turn in contents]
    return (
        [(unquote(role), unescape(text)) for role, _, text in parts],
        "".join(
            f"{TURN_START}{turn}{TURN_END}{separator}"
            for turn, separator in zip(contents, separators)
        ),
        "".join(map(unescape, decoded)),
    )


def read_conversations(trees_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Reconstruct each conversation from its last node's attention intervals and position ids.

    Returns ``conv_id``, ``turns``, the ``formatted`` text and the unescaped ``loss_text``.
    """

    def decode_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, positions, loss_mask, nodes, conversations in rows:
            decoded_paths = {}
            for conversation in conversations:
                last_node = conversation["last_node"]
                if last_node not in decoded_paths:
                    intervals = [*nodes[last_node]["attends_to"], nodes[last_node]]
                    attended = np.concatenate(
                        [
                            np.arange(interval["start"], interval["stop"])
                            for interval in intervals
                        ]
                    )
                    if not np.array_equal(
                        positions[attended], np.arange(len(attended))
                    ):
                        raise ValueError(
                            f"Position ids do not count up in {conversation}."
                        )
                    decoded_paths[last_node] = _decode_path(
                        ids[attended], loss_mask[attended], codec
                    )
                yield conversation["conv_id"], *decoded_paths[last_node]

    input_df = trees_df.select(
        "token_ids", "position_ids", "loss_mask", "nodes", "conversations"
    )
    schema = """conv_id long, turns array<struct<role: string, text: string>>,
        formatted string, loss_text string"""
    return map_rows(input_df, decode_trees, schema, _TREE_BATCH_SIZE)

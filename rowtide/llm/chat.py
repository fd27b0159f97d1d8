"""Format conversations as prefix trees, so that shared leading turns are emitted only once.

Each tree is one training sequence, with one node per turn in depth-first order. A token's position
id is its offset within its own conversation. It may attend to earlier tokens in its node and to
the node's `ancestors` intervals, so each conversation has the same context as if encoded alone.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.chat_template import MARKERS, ChatTokenizer, parse_turns, unescape
from rowtide.llm.sieve import BloomFilteredKeySet
from rowtide.llm.texts import sanitize_text
from rowtide.llm.workers import map_rows, map_slices
from rowtide.operators.joins import lookup_join
from rowtide.operators.ordered import apply_sliced_window, sum_before
from rowtide.session import materialize

_INTERVAL_FIELDS = "start: int, end: int"
_TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    f"nodes array<struct<{_INTERVAL_FIELDS}, ancestors: array<struct<{_INTERVAL_FIELDS}>>>>, "
    "conversations array<struct<conv_id: bigint, part: bigint, last_node: int>>"
)
_CONVERSATION_SCHEMA = (
    "conv_id bigint, part bigint, formatted string, "
    "turns array<struct<role: string, text: string>>, loss_text string"
)


@dataclass(frozen=True)
class TreeConfig:
    """Size limits and loss mask settings for prefix trees.

    A conversation that would push a tree over a limit starts a new tree, repeating the shared
    prefix. One that exceeds `max_tokens` gets its own tree. Only conversations over `part_bytes`,
    far beyond any context length, are split at turn boundaries into numbered parts. The loss mask
    covers the text of `loss_roles` turns and, if `loss_on_close` is set, their closing marker.
    """

    max_tokens: int = 16_384
    max_conversations: int = 1_024
    part_bytes: int = 4 * 1024 * 1024
    loss_roles: Collection[str] = ("assistant",)
    loss_on_close: bool = False


def build_trees(
    turns_df: DataFrame, tokenizer: ChatTokenizer, config: TreeConfig = TreeConfig()
) -> DataFrame:
    """Merge conversations, given as rows of `conv_id`, `turn`, `role` and `text`, into trees.

    Returns `token_ids`, `position_ids`, `loss_weights` (the number of conversations sharing the
    token, or 0 outside the loss mask), `nodes` and `conversations` (`part` is null unless split).

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id` are dropped.
    """
    tokenizer_bc = turns_df.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_conversations(conversations: Iterator[dict]) -> Iterator[dict]:
        builder = _TreeBuilder(tokenizer_bc.value, config)
        for conversation in conversations:
            turns = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
            conv_key = conversation["conv_id"], conversation["part"]
            if not builder.add(conv_key, turns):
                yield builder.as_row()
                builder = _TreeBuilder(tokenizer_bc.value, config)
                builder.add(conv_key, turns)
        if builder.conversations:
            yield builder.as_row()

    sorted_df = _sort_depth_first(
        _split_conversations(_normalize_turns(turns_df), config.part_bytes)
    )
    return map_rows(sorted_df, pack_conversations, _TREE_SCHEMA)


def read_conversations(trees_df: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Decode each conversation from the trees, using the attention context of its last token.

    Returns `conv_id`, `part`, `formatted`, and unescaped `turns` and `loss_text`.
    """
    tokenizer_bc = trees_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> list:
        decoded_rows = [
            conversation
            for tree in zip(*batch.columns, strict=True)
            for conversation in _decode_tree(tokenizer_bc.value, *tree)
        ]
        return [list(column) for column in zip(*decoded_rows, strict=True)]

    projected_df = trees_df.select(
        "token_ids", "loss_weights", "nodes", "conversations"
    )
    return map_slices(
        projected_df, decode_batch, _CONVERSATION_SCHEMA, max_bytes=128 * 1024
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = sanitize_text("role")
    text = sanitize_text("text")
    return turns_df.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(role, text).alias("digest"),
    )


def _split_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add a `part` column so tasks aggregate conversations in chunks of about `part_bytes`."""
    n_bytes = F.octet_length("role") + F.octet_length("text") + sum(map(len, MARKERS))
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(n_bytes).alias("n_bytes"))
    long_ids_df = materialize(
        sizes_df.filter(F.col("n_bytes") > part_bytes).select("conv_id"), "long-chats"
    )
    long_id_set = BloomFilteredKeySet(long_ids_df)
    unsplit_df = long_id_set.remove_from(turns_df, "conv_id").withColumn(
        "part", F.lit(None).cast("bigint")
    )
    if not long_id_set.n_keys:
        return unsplit_df
    to_split_df = materialize(
        long_id_set.narrow(turns_df, "conv_id").join(long_ids_df, "conv_id"),
        "long-chat-turns",
    )
    offsets_df = apply_sliced_window(
        to_split_df, ["conv_id"], ["turn", "digest"], part=sum_before(n_bytes)
    )
    return unsplit_df.unionByName(
        offsets_df.withColumn("part", F.floor(F.col("part") / part_bytes))
    )


def _sort_depth_first(turns_df: DataFrame) -> DataFrame:
    """Return one row per conversation or part, ordered so that shared prefixes are adjacent.

    Sorting by turn hashes gives a depth-first traversal of the prefix tree, and range partitioning
    can spread a common prefix across partitions. Conversations with a unique first turn are
    identified up front from hashes alone and skip that shuffle.
    """
    first_digest = F.min(F.struct("turn", "digest"))["digest"].alias("digest")
    first_turns_df = materialize(
        turns_df.groupBy("conv_id").agg(first_digest), "openings"
    )
    common_df = first_turns_df.groupBy("digest").count().filter(F.col("count") > 1)
    shared_ids_df = lookup_join(
        first_turns_df, common_df, ["digest"], "left_semi"
    ).select("conv_id")

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "digest"))
    ).alias("turns")
    splits = BloomFilteredKeySet(materialize(shared_ids_df, "related")).split(
        turns_df, "conv_id"
    )
    shared_df, unique_df = (
        df.groupBy("conv_id", "part").agg(sorted_turns) for df in splits
    )
    sort_cols = "turns.digest", "conv_id", "part"
    return (
        shared_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .union(unique_df)
    )


@dataclass
class _Node:
    said: tuple[str, str]
    number: int
    ids: np.ndarray
    in_loss: np.ndarray
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _TreeBuilder:
    """Builds a prefix tree incrementally. Conversations must be added in depth-first order."""

    def __init__(self, tokenizer: ChatTokenizer, config: TreeConfig) -> None:
        self._tokenizer, self._layout = tokenizer, config
        self._nodes: list[_Node] = []
        self._path: list[_Node] = []
        self._n_tokens = 0
        self.conversations: list[tuple[int, int | None, int]] = []

    def add(
        self, conv_key: tuple[int, int | None], turns: list[tuple[str, str]]
    ) -> bool:
        """Add a conversation if the tree is empty, or if it shares the root and fits the limits."""
        depth = 0
        while (
            depth < min(len(turns), len(self._path))
            and self._path[depth].said == turns[depth]
        ):
            depth += 1
        if self._nodes and (
            not depth or len(self.conversations) >= self._layout.max_conversations
        ):
            return False
        encoded = [self._encode(*turn) for turn in turns[depth:]]
        n_new_tokens = sum(len(ids) for ids, _ in encoded)
        if (
            self._nodes
            and n_new_tokens
            and self._n_tokens + n_new_tokens > self._layout.max_tokens
        ):
            return False
        del self._path[depth:]
        for turn, (ids, loss_mask) in zip(turns[depth:], encoded, strict=True):
            self._descend(turn, ids, loss_mask)
        for node in self._path:
            node.n_conversations += 1
        self.conversations.append((*conv_key, self._path[-1].number))
        return True

    def as_row(self) -> dict:
        """Return the tree as a row matching `_TREE_SCHEMA`."""
        nodes = self._nodes
        positions = [
            np.arange(len(node.ids), dtype=np.int32) + node.position for node in nodes
        ]
        return {
            "token_ids": np.concatenate([node.ids for node in nodes]),
            "position_ids": np.concatenate(positions),
            "loss_weights": np.concatenate(
                [node.in_loss * node.n_conversations for node in nodes]
            ),
            "nodes": [(node.start, node.end, node.ancestors) for node in nodes],
            "conversations": self.conversations,
        }

    def _encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        prefix, body, suffix = self._tokenizer.encode_turn(role, text)
        ids = np.array(prefix + body + suffix, np.int32)
        loss_mask = np.zeros_like(ids)
        if role in self._layout.loss_roles:
            loss_mask[
                len(prefix) : None if self._layout.loss_on_close else -len(suffix)
            ] = 1
        return ids, loss_mask

    def _descend(
        self, turn: tuple[str, str], ids: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        ancestors = self._path[-1].visible() if self._path else []
        position = sum(end - start for start, end in ancestors)
        node = _Node(
            turn, len(self._nodes), ids, loss_mask, self._n_tokens, position, ancestors
        )
        self._nodes.append(node)
        self._path.append(node)
        self._n_tokens = node.end


def _decode_tree(
    tokenizer: ChatTokenizer,
    token_ids: pa.ListScalar,
    loss_weights: pa.ListScalar,
    nodes: pa.ListScalar,
    conversations: pa.ListScalar,
) -> Iterator[tuple]:
    all_ids = token_ids.values.to_numpy()
    weights = loss_weights.values.to_numpy()
    for conversation in conversations.as_py():
        last_node = nodes[conversation["last_node"]].as_py()
        indices = np.concatenate(
            [
                np.arange(s["start"], s["end"])
                for s in (*last_node["ancestors"], last_node)
            ]
        )
        ids = all_ids[indices]
        formatted = tokenizer.decode(ids.tolist())
        bounds = np.flatnonzero(
            np.diff(weights[indices] > 0, prepend=False, append=False)
        )
        loss_texts = (
            tokenizer.decode(ids[start:end].tolist())
            for start, end in bounds.reshape(-1, 2)
        )
        text_fields = (
            formatted,
            parse_turns(formatted),
            "".join(map(unescape, loss_texts)),
        )
        yield conversation["conv_id"], conversation["part"], *text_fields

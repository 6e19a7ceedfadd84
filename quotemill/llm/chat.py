"""Formats conversations as prefix trees, so that shared leading turns are trained on only once.

A tree is a single token sequence in depth-first order, with one node per turn. A node's position
ids continue from its parent's, and it attends to its ancestors' token intervals and, causally, to
itself. The model therefore sees each conversation exactly as it would as a standalone sequence.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. The two special tokens take the first
ids after the vocabulary. Within a text, `<|` is escaped as `<\\|`, so it cannot inject a special
token or any other control string; roles are percent-encoded.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.batches import split_by_size
from quotemill.llm.vocabulary import Encoder, Vocabulary
from quotemill.operators.joins import lookup_join
from quotemill.session import broadcast_object, checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_INTERVAL = [("start", pa.int32()), ("end", pa.int32())]
_INTERVALS = pa.list_(pa.struct(_INTERVAL))
_NODE = pa.struct([*_INTERVAL, ("parent", pa.int32()), ("ancestors", _INTERVALS)])
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_BATCH_BYTES = 1 << 20
_TURN_OVERHEAD_BYTES = 32


def escape(text: str) -> str:
    """Escape control strings by adding a backslash between `<` and `|`. Other text is unchanged."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


@dataclass(frozen=True)
class _EncodedTurn:
    """A tokenized turn and the slice of its tokens that contributes to the loss."""

    content: tuple[str, str]
    ids: np.ndarray
    learned: slice


@dataclass
class _Node:
    turn: _EncodedTurn
    parent: int
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token intervals that a child attends to, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _PrefixTree:
    """A prefix tree of turns, built depth-first by adding conversations in sorted order."""

    nodes: list[_Node] = field(default_factory=list)
    branch: list[int] = field(default_factory=list)
    leaves: list[tuple[object, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_turns(self, turns: list[_EncodedTurn]) -> int:
        depth = 0
        for node_index, turn in zip(self.branch, turns):
            if self.nodes[node_index].turn.content != turn.content:
                break
            depth += 1
        return depth

    def add(self, conv_id: object, turns: list[_EncodedTurn]) -> None:
        del self.branch[self.shared_turns(turns) :]
        for turn in turns[len(self.branch) :]:
            node = _Node(turn, parent=-1, start=self.size, position=0, ancestors=[])
            if self.branch:
                parent_node = self.nodes[self.branch[-1]]
                node.parent, node.ancestors = self.branch[-1], parent_node.visible()
                node.position = parent_node.position + len(parent_node.turn.ids)
            self.branch.append(len(self.nodes))
            self.nodes.append(node)
        for node_index in self.branch:
            self.nodes[node_index].uses += 1
        self.leaves.append((conv_id, self.branch[-1]))

    def row(self) -> dict:
        ids = np.concatenate([node.turn.ids for node in self.nodes])
        positions = np.arange(len(ids), dtype=np.int32)
        weights = np.zeros(len(ids), np.int32)
        for node in self.nodes:
            positions[node.start : node.end] += node.position - node.start
            weights[node.start : node.end][node.turn.learned] = node.uses
        return {
            "tree_id": self.leaves[0][0],
            "input_ids": ids,
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [
                (node.start, node.end, node.parent, node.ancestors)
                for node in self.nodes
            ],
            "conversations": self.leaves,
        }


def _build_prefix_trees(
    conversations: Iterable[tuple[object, list[_EncodedTurn]]],
    max_tokens: int,
    max_conversations: int,
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        n_shared_turns = tree.shared_turns(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[n_shared_turns:])
        is_full = (
            n_new_tokens
            and tree.size + n_new_tokens > max_tokens
            or len(tree.leaves) >= max_conversations
        )
        if tree.nodes and (not n_shared_turns or is_full):
            yield tree
            tree = _PrefixTree()
        tree.add(conv_id, turns)
    if tree.nodes:
        yield tree


class ChatTemplate:
    """Encodes chat turns as tokens and parses formatted conversations.

    The loss mask includes the texts of `loss_roles`. With `learn_turn_end`, it also includes their
    end-of-turn tokens.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        loss_roles: Iterable[str] = ("assistant",),
        learn_turn_end: bool = False,
    ) -> None:
        self._vocabulary = vocabulary
        self._encoder = Encoder(vocabulary)
        self._learned_roles = frozenset(loss_roles)
        self._learn_turn_end = learn_turn_end
        self.start_id = len(vocabulary.token_bytes)
        self.end_id = self.start_id + 1
        self._closing = [self.end_id, vocabulary.token_bytes.index(b"\n")]

    def encode(self, messages: list[tuple[str, str]]) -> list[_EncodedTurn]:
        """Tokenize `(role, text)` pairs, header and text separately so that no token spans both."""
        parts = [
            part
            for role, text in messages
            for part in (f"{quote(role)}\n", escape(text))
        ]
        ids, offsets = self._encoder.encode(pa.array(parts, pa.string()))
        turns = []
        for message, start, text_start, end in zip(
            messages, offsets[::2], offsets[1::2], offsets[2::2]
        ):
            tokens = np.concatenate([[self.start_id], ids[start:end], self._closing])
            loss_span = slice(
                1 + text_start - start, 1 + end - start + self._learn_turn_end
            )
            is_loss_role = message[0] in self._learned_roles
            mask = loss_span if is_loss_role else slice(0)
            turns.append(_EncodedTurn(message, tokens.astype(np.int32), mask))
        return turns

    def spellings(self) -> np.ndarray:
        """Return the bytes of each token, indexed by id and including special tokens."""
        special_tokens = [TURN_START.encode(), TURN_END.encode()]
        return np.array([*self._vocabulary.token_bytes, *special_tokens], object)

    @staticmethod
    def parse(formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into `(role, text)` pairs."""
        turns = formatted.split(f"{TURN_END}\n")[:-1]
        escaped_messages = (
            turn.removeprefix(TURN_START).split("\n", 1) for turn in turns
        )
        return [(unquote(role), unescape(text)) for role, text in escaped_messages]


def _group_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate turns into one row per conversation, split by whether the first turn is shared.

    Returns the conversations with a unique first turn, and the rest sorted by their turn hashes.
    The split uses hashes, so only texts that can be merged go through the sort shuffle.
    """
    content_cols = [
        make_valid_utf8(coalesce(c, lit(""))).alias(c) for c in ("role", "text")
    ]
    sort_keys = [isnull("turn"), "turn"]
    by_conversation = turns.groupBy(struct("conv_id").alias("key"))

    first_turn_hash = F.min(struct(*sort_keys, xxhash64(*content_cols).alias("hash")))[
        "hash"
    ]
    first_turns = checkpoint(by_conversation.agg(first_turn_hash.alias("opening")))
    shared_hashes = (
        first_turns.groupBy("opening").count().where("count > 1").drop("count")
    )
    mergeable_keys = checkpoint(
        lookup_join(first_turns, shared_hashes, ["opening"], "left_semi", ["key"])
    )

    n_bytes = coalesce(octet_length("text"), lit(0)) + _TURN_OVERHEAD_BYTES
    sorted_turns = sort_array(collect_list(struct(*sort_keys, *content_cols)))
    conversations = by_conversation.agg(
        sorted_turns.alias("turns"), F.sum(n_bytes).alias("n_bytes")
    )
    path = transform("turns", lambda turn: F.hex(xxhash64(turn["role"], turn["text"])))
    mergeable = conversations.join(mergeable_keys, "key", "left_semi").withColumn(
        "path", array_join(path, "/")
    )
    return tuple(
        df.select("key.conv_id", "turns.role", "turns.text", "n_bytes")
        for df in (
            conversations.join(mergeable_keys, "key", "left_anti"),
            mergeable.orderBy("path", "key"),
        )
    )


def _to_record_batches(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer `(row, size in bytes)` pairs into record batches of bounded size."""
    buffer, buffer_bytes = [], 0
    for row, row_bytes in rows:
        buffer.append(row)
        buffer_bytes += row_bytes
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def format_trees(
    turns: DataFrame,
    template: ChatTemplate,
    max_tokens: int = 8192,
    max_conversations: int = 256,
) -> DataFrame:
    """Merge conversations, given as rows of conv_id, turn, role and text, into prefix trees.

    Returns one row per tree: tree_id (its first conv_id); input_ids; position_ids; loss_weights,
    the number of conversations whose loss includes each token; nodes, each with its token interval,
    parent and ancestors' intervals; and conversations, each conv_id with its `last_turn` node.

    Conversations are range-partitioned by their turns to avoid skew: a system prompt or
    conversation shared by a third of the table is spread over many tasks. When a tree would exceed
    `max_tokens` or `max_conversations`, a new tree is started that repeats the shared turns. A
    single conversation is never split or truncated; like a document, it must fit in one task.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are
    kept as repeated turns. A null role or text is treated as empty, and rows with a null conv_id
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_template = broadcast_object(turns.sparkSession, template)
    id_type = pa.string() if dict(turns.dtypes)["conv_id"] == "string" else pa.int64()
    schema = pa.schema(
        {
            "tree_id": id_type,
            **dict.fromkeys(
                ["input_ids", "position_ids", "loss_weights"], pa.list_(pa.int32())
            ),
            "nodes": pa.list_(_NODE),
            "conversations": pa.list_(
                pa.struct({"conv_id": id_type, "last_turn": pa.int32()})
            ),
        }
    )

    def encode_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[object, list[_EncodedTurn]]]:
        for batch in batches:
            for span in split_by_size(batch["n_bytes"].to_numpy(), _BATCH_BYTES):
                rows = batch[span].to_pylist()
                conversations = [list(zip(row["role"], row["text"])) for row in rows]
                unique_messages = list(
                    {message for messages in conversations for message in messages}
                )
                encoded_turns = dict(
                    zip(
                        unique_messages,
                        broadcast_template.value.encode(unique_messages),
                    )
                )
                for row, messages in zip(rows, conversations):
                    yield row["conv_id"], [
                        encoded_turns[message] for message in messages
                    ]

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _build_prefix_trees(
            encode_conversations(batches), max_tokens, max_conversations
        )
        return _to_record_batches(
            ((tree.row(), 12 * tree.size) for tree in trees), schema
        )

    standalone, merged = (
        df.mapInArrow(build_tree_batches, from_arrow_schema(schema))
        for df in _group_conversations(turns)
    )
    return standalone.union(merged)


def _decode_tree(tree: pa.StructScalar, token_bytes: np.ndarray) -> Iterator[dict]:
    tree_tokens = token_bytes[tree["input_ids"].values.to_numpy()]
    loss_mask = tree["loss_weights"].values.to_numpy() > 0
    nodes = tree["nodes"].as_py()
    for conversation in tree["conversations"].as_py():
        leaf = nodes[conversation["last_turn"]]
        indices = np.concatenate(
            [np.arange(i["start"], i["end"]) for i in [*leaf["ancestors"], leaf]]
        )
        tokens = tree_tokens[indices]
        formatted = b"".join(tokens).decode()
        boundaries = np.flatnonzero(
            np.diff(loss_mask[indices], prepend=False, append=False)
        )
        loss_texts = (
            b"".join(tokens[start:end]).decode()
            for start, end in boundaries.reshape(-1, 2)
        )
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "n_tokens": len(indices),
            "formatted": formatted,
            "turns": ChatTemplate.parse(formatted),
            "loss_text": "".join(map(unescape, loss_texts)),
        }


def read_conversations(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation in `format_trees` output from the tokens its last turn attends to.

    Returns conv_id, tree_id, n_tokens, the `formatted` text, its `turns` (role and text), and
    `loss_text`: all text that contributes to the loss, unescaped and in order.
    """
    broadcast_template = broadcast_object(trees.sparkSession, template)
    id_type = pa.string() if dict(trees.dtypes)["tree_id"] == "string" else pa.int64()
    schema = pa.schema(
        {
            "conv_id": id_type,
            "tree_id": id_type,
            "n_tokens": pa.int64(),
            "formatted": pa.string(),
            "turns": _TURNS,
            "loss_text": pa.string(),
        }
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = broadcast_template.value.spellings()
        tree_structs = (tree for batch in batches for tree in batch.to_struct_array())
        rows = (row for tree in tree_structs for row in _decode_tree(tree, token_bytes))
        return _to_record_batches(
            ((row, 3 * len(row["formatted"])) for row in rows), schema
        )

    return trees.drop("position_ids").mapInArrow(
        decode_batches, from_arrow_schema(schema)
    )

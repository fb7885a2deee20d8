"""Format conversations for training, packing shared leading turns into prefix trees.

Conversations with a common prefix are packed into one sequence that stores each distinct prefix
once, in depth-first order. Each token keeps its position id from its own conversation, and attends
causally to its own turn and to the spans of that turn's ancestors. The model therefore produces the
same output as for separate conversations, without recomputing shared prompts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from shopwright.llm import chat_template as template
from shopwright.llm.piece_model import PieceType, PieceModel
from shopwright.llm.pieces import Tokenizer
from shopwright.llm.support.arrays import RaggedArray, mark_run_starts
from shopwright.llm.support.tasks import (
    Columns,
    map_partitions,
    map_sorted_groups,
    iter_chunks,
)
from shopwright.operators.running import count_before, with_running_aggregates
from shopwright.sources.scratch import materialize

TRAINED_ROLE = "assistant"

_TREE_COLUMNS = {
    "tree_id": "long",
    "token_ids": "array<int>",
    "position_ids": "array<int>",
    "loss_mask": "array<boolean>",
    "turns": "array<struct<start: int, end: int, n_conversations: int,"
    "ancestors: array<struct<start: int, end: int>>>>",
    "conversations": "array<struct<conv_id: long, last_turn: int>>",
}
_DECODED_COLUMNS = {
    "conv_id": "long",
    "tree_id": "long",
    "formatted": "string",
    "turns": "array<struct<role: string, text: string>>",
    "loss_text": "string",
}
_FORMAT_BATCH_SIZE = 1 << 20


def format_conversations(
    turns: DataFrame,
    model: PieceModel,
    max_tokens: int = 16_384,
    max_conversations: int = 64,
) -> DataFrame:
    """Convert rows (`conv_id`, `turn`, `role`, `text`) into one token sequence per prefix tree.

    Every row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), role and
    text. Null roles and texts become empty strings, rows with a null `conv_id` are dropped, and
    other columns are ignored. The two `chat_template` special tokens are appended to the vocabulary.

    Conversations with a common prefix are split across trees if one tree would exceed `max_tokens`
    or `max_conversations`. Conversations are never truncated: an oversized one gets its own tree.

    Returns one row per tree:
        tree_id: the minimum `conv_id` in the tree.
        token_ids, position_ids, loss_mask: per-token arrays. The mask is true for assistant text.
        turns: each node's token span (`start`, exclusive `end`), the number of conversations that
            share it (`n_conversations`, its loss weight), and the spans of its `ancestors`.
        conversations: each `conv_id` with its `last_turn`, an index into `turns`.
    """
    turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id)",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    # Sorting conversations by their turn hashes gives a depth-first traversal of all trees.
    turn_key = struct(isnull("turn"), "turn", xxhash64("role", "text").alias("hash"))
    paths = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn_key))["hash"].alias("path")
    )
    paths = materialize(paths.withColumn("root", col("path")[0]))
    ranked = with_running_aggregates(
        paths, "root", ["path", "conv_id"], {"rank": count_before()}
    )
    group_assignments = ranked.selectExpr(
        "conv_id", "rank", f"xxhash64(root, rank DIV {max_conversations}) AS grove"
    )

    tokenizer = turns.sparkSession.sparkContext.broadcast(_build_chat_tokenizer(model))

    def format_batch(batch: pa.RecordBatch) -> Columns:
        trees = [
            tree.as_row() for tree in _build_trees(batch, tokenizer.value, max_tokens)
        ]
        return {name: [tree[name] for tree in trees] for name in _TREE_COLUMNS}

    return map_sorted_groups(
        turns.join(materialize(group_assignments), "conv_id"),
        "grove",
        ["rank", "conv_id", asc_nulls_last("turn"), "role", "text"],
        format_batch,
        _to_ddl(_TREE_COLUMNS),
        _FORMAT_BATCH_SIZE,
    )


def read_conversations(trees: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the tokens each conversation's last turn attends to, for validation or debugging.

    Returns one row per conversation: `conv_id`, `tree_id`, the `formatted` text, `turns` (unescaped
    `role` and `text`), and `loss_text` (all unescaped text selected by the loss mask).
    """
    tokenizer = trees.sparkSession.sparkContext.broadcast(_build_chat_tokenizer(model))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "token_ids"):
            rows = list(_decode_conversations(chunk, tokenizer.value))
            yield {name: [row[name] for row in rows] for name in _DECODED_COLUMNS}

    return map_partitions(
        trees.drop("position_ids"), decode_partition, _to_ddl(_DECODED_COLUMNS)
    )


@dataclass(frozen=True)
class _Turn:
    """A tokenized turn. Equality is based on role and text only."""

    role: str
    text: str
    tokens: np.ndarray = field(compare=False)
    loss_mask: np.ndarray = field(compare=False)


@dataclass
class _Node:
    """A prefix tree node holding a turn and its offset in the token sequence."""

    turn: _Turn
    number: int
    start: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.tokens)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token spans of the ancestors and this node, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]

    def positions(self) -> np.ndarray:
        prefix_length = sum(end - start for start, end in self.ancestors)
        return np.arange(
            prefix_length, prefix_length + len(self.turn.tokens), dtype=np.int32
        )


@dataclass
class _Tree:
    """A prefix tree that takes conversations in depth-first order, branching off the last path."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    last_turns: dict[int, int] = field(default_factory=dict)

    def accepts(self, turns: Sequence[_Turn], max_tokens: int) -> bool:
        n_shared = self._shared(turns)
        n_new_tokens = sum(len(turn.tokens) for turn in turns[n_shared:])
        return n_shared > 0 and (
            n_new_tokens == 0 or self.nodes[-1].end + n_new_tokens <= max_tokens
        )

    def add(self, conv_id: int, turns: Sequence[_Turn]) -> None:
        del self.path[self._shared(turns) :]
        for turn in turns[len(self.path) :]:
            start = self.nodes[-1].end if self.nodes else 0
            ancestors = self.path[-1].lineage() if self.path else []
            self.path.append(_Node(turn, len(self.nodes), start, ancestors))
            self.nodes.append(self.path[-1])
        for node in self.path:
            node.n_conversations += 1
        self.last_turns[conv_id] = self.path[-1].number

    def as_row(self) -> dict[str, object]:
        return {
            "tree_id": min(self.last_turns),
            "token_ids": np.concatenate([node.turn.tokens for node in self.nodes]),
            "position_ids": np.concatenate([node.positions() for node in self.nodes]),
            "loss_mask": np.concatenate([node.turn.loss_mask for node in self.nodes]),
            "turns": [
                (n.start, n.end, n.n_conversations, n.ancestors) for n in self.nodes
            ],
            "conversations": list(self.last_turns.items()),
        }

    def _shared(self, turns: Sequence[_Turn]) -> int:
        return sum(
            takewhile(bool, (node.turn == turn for node, turn in zip(self.path, turns)))
        )


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _build_chat_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the turn delimiters added as decode-only special tokens."""
    extended_model = replace(
        model,
        texts=(*model.texts, template.TURN_START, template.TURN_END),
        scores=(*model.scores, 0.0, 0.0),
        kinds=(*model.kinds, PieceType.USER_DEFINED, PieceType.USER_DEFINED),
        adds_space=False,
    )
    return Tokenizer(extended_model)


def _tokenize_turns(batch: pa.RecordBatch, tokenizer: Tokenizer) -> Iterator[_Turn]:
    roles = batch["role"].to_pylist()
    texts = batch["text"].to_pylist()
    headers = tokenizer.encode(
        pa.array([template.escape_role(role) + "\n" for role in roles])
    )
    bodies = tokenizer.encode(pa.array(map(template.escape_text, texts)))
    vocab_size = len(tokenizer.model.texts)
    prefix = [vocab_size - 2]
    suffix = [vocab_size - 1, *tokenizer.encode(pa.array(["\n"])).values]
    for role, text, header, body in zip(roles, texts, headers, bodies):
        parts = prefix, header, body, suffix
        mask = np.repeat(
            [False, False, role == TRAINED_ROLE, False], list(map(len, parts))
        )
        yield _Turn(role, text, np.concatenate(parts, dtype=np.int32), mask)


def _build_trees(
    batch: pa.RecordBatch, tokenizer: Tokenizer, max_tokens: int
) -> list[_Tree]:
    keys = zip(batch["grove"].to_pylist(), batch["conv_id"].to_pylist())
    rows = zip(keys, _tokenize_turns(batch, tokenizer))
    trees, prev_group_id = [], None
    for (group_id, conv_id), conv_rows in groupby(rows, key=lambda row: row[0]):
        turns = [turn for _, turn in conv_rows]
        if group_id != prev_group_id or not trees[-1].accepts(turns, max_tokens):
            trees.append(_Tree())
        trees[-1].add(conv_id, turns)
        prev_group_id = group_id
    return trees


def _decode_conversations(
    trees: pa.RecordBatch, tokenizer: Tokenizer
) -> Iterator[dict[str, object]]:
    tree_metadata = trees.select(["tree_id", "turns", "conversations"]).to_pylist()
    all_tokens = RaggedArray.of_lists(trees["token_ids"])
    masks = RaggedArray.of_lists(trees["loss_mask"])
    for tree, tokens, mask in zip(tree_metadata, all_tokens, masks):
        for conversation in tree["conversations"]:
            last_turn = tree["turns"][conversation["last_turn"]]
            spans = [*last_turn["ancestors"], last_turn]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            run_starts = np.flatnonzero(mark_run_starts(mask[indices]))
            runs = tokenizer.decode(
                RaggedArray(tokens[indices], np.append(run_starts, len(indices)))
            )
            texts = [run.tobytes().decode() for run in runs]
            loss_texts = [
                text
                for text, in_loss in zip(texts, mask[indices[run_starts]])
                if in_loss
            ]
            yield {
                "conv_id": conversation["conv_id"],
                "tree_id": tree["tree_id"],
                "formatted": "".join(texts),
                "turns": template.parse_turns("".join(texts)),
                "loss_text": "".join(map(template.unescape_text, loss_texts)),
            }

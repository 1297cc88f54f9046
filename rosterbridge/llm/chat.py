"""Render conversations for training after a minimum-cost repair of their role sequence.

Conversations are processed in parts with a bounded number of turns; nearly all fit in one part.
For longer ones, each part is reduced to a cost matrix, the matrices are combined in a tree
reduction, and the boundary states are propagated back down to the parts. The repair is therefore
optimal for the whole conversation, even though no task holds more than one part of it at a time.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from rosterbridge.functions.columns import fill_null
from rosterbridge.llm.documents import text_or_empty
from rosterbridge.llm.roles import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    RepairCosts,
    min_plus_product,
    role_to_state,
)
from rosterbridge.llm.workers import apply_arrow_udf
from rosterbridge.operators.joins import anti_join, lookup, semi_join
from rosterbridge.operators.ranking import number_rows
from rosterbridge.sinks.scratch import materialize

_PART_KEY = ["chat", "part"]
_TURN_ORDER = ["lacks_number", "turn", "role", "text"]
_MATRIX = "array<array<double>>"
_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "reply_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape each marker with a zero-width space so that the text cannot inject a turn."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
        return text


@dataclass
class _RepairCounts:
    n_turns: int = 0
    n_merged: int = 0
    n_relabelled: int = 0
    n_inserted: int = 0


@dataclass
class _Transcript:
    """Output buffer for one part, initialised with the final ``state`` of the previous part."""

    template: ChatTemplate
    state: int
    length: int = 0
    pieces: list[str] = field(default_factory=list)
    reply_spans: list[tuple[int, int]] = field(default_factory=list)
    counts: _RepairCounts = field(default_factory=_RepairCounts)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def open_turns(self, *states: int) -> None:
        for state in states:
            if self.state != START:
                self.write(self.template.closing)
            self.write(self.template.opening.format(role=ROLE_NAMES[state]))
            self.state = state
            self.counts.n_turns += 1

    def say(self, text: str) -> None:
        start = self.length
        self.write(self.template.defused(text))
        if text and self.state == ASSISTANT:
            self.reply_spans.append((start, self.length))


def _render_parts(
    costs: RepairCosts, template: ChatTemplate, parts: pa.StructArray
) -> pa.Array:
    @cache
    def find_min_cost_path(
        roles: tuple[int, ...], first: int, last: int | None
    ) -> list[int]:
        return costs.cheapest_states(costs.matrices(roles), first, last)

    def render(turns: list[dict], first: int, last: int | None, is_final: bool) -> dict:
        roles = tuple(role_to_state(turn["role"]) for turn in turns)
        out = _Transcript(template, first)
        for turn, role, (prev_state, state) in zip(
            turns, roles, pairwise(find_min_cost_path(roles, first, last))
        ):
            transition = costs.moves[prev_state][state]
            if transition.merges:
                out.write(template.separator)
            else:
                out.open_turns(*transition.inserted, state)
            out.say(turn["text"])
            out.counts.n_merged += transition.merges
            out.counts.n_inserted += len(transition.inserted)
            out.counts.n_relabelled += role != state
        if is_final:
            out.open_turns(*(trailing_states := costs.ending(out.state)))
            out.counts.n_inserted += len(trailing_states)
            out.write(template.closing)
        return {
            "text": "".join(out.pieces),
            "reply_spans": out.reply_spans,
            **asdict(out.counts),
        }

    return pa.array([render(**part) for part in parts.to_pylist()], _RENDERED_TYPE)


def _compute_part_matrices(costs: RepairCosts, roles: pa.ListArray) -> pa.Array:
    states = ([role_to_state(role) for role in part] for part in roles.to_pylist())
    return pa.array(
        [min_plus_product(costs.matrices(part)).tolist() for part in states]
    )


def _compute_group_matrices(groups: pa.ListArray) -> pa.Array:
    return pa.array(
        [min_plus_product(np.array(group)).tolist() for group in groups.to_pylist()]
    )


def _resolve_inner_states(costs: RepairCosts, groups: pa.StructArray) -> pa.Array:
    paths = [
        costs.cheapest_states(
            np.array(group["matrices"]), group["first"], group["last"]
        )
        for group in groups.to_pylist()
    ]
    return pa.array(paths, pa.list_(pa.int32()))


def _resolve_boundary_states(
    parts: DataFrame, max_parts: int, costs: RepairCosts, fan_in: int
) -> DataFrame:
    """Compute boundary states ``(chat, part, first, last)`` from each part's cost ``matrix``."""
    spark = parts.sparkSession
    matrices = sort_array(collect_list(struct("part", "matrix"))).matrix
    groups = parts.groupBy("chat", floor(col("part") / fan_in)).agg(matrices)
    groups = groups.toDF(*_PART_KEY, "matrices")
    if max_parts <= fan_in:
        groups = groups.withColumns(
            {"first": lit(START), "last": lit(None).cast("int")}
        )
    else:
        groups = materialize(groups)
        product = apply_arrow_udf(
            spark, col("matrices"), _compute_group_matrices, _MATRIX
        )
        parents = groups.select(*_PART_KEY, product.alias("matrix"))
        parents = _resolve_boundary_states(
            parents, math.ceil(max_parts / fan_in), costs, fan_in
        )
        groups = groups.join(parents, _PART_KEY)

    udf_input = struct("matrices", "first", "last")
    states = apply_arrow_udf(
        spark, udf_input, partial(_resolve_inner_states, costs), "array<int>"
    )
    position = col("place")
    return (
        groups.select(*_PART_KEY, states.alias("states"))
        .withColumn("place", explode(sequence(lit(0), size("states") - 2)))
        .select(
            "chat",
            (col("part") * fan_in + position).alias("part"),
            get("states", position).alias("first"),
            get("states", position + 1).alias("last"),
        )
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    return turns.groupBy(*_PART_KEY, "n_parts").agg(sorted_turns.alias("turns"))


def _split_conversations(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Group sorted turns into parts, resolving boundary states for multi-part conversations."""
    long_chats = materialize(
        turns.groupBy("chat").count().where(col("count") > part_turns)
    )
    short_chats = anti_join(turns, long_chats.select("chat"))
    short_chats = _group_turns_by_part(
        short_chats.withColumns({"part": lit(0), "n_parts": lit(1)})
    )
    short_chats = short_chats.withColumns(
        {"first": lit(START), "last": lit(None).cast("int")}
    )
    (max_turns,) = long_chats.agg(F.max("count")).first()
    if not max_turns:
        return short_chats

    numbered = semi_join(turns, long_chats.select("chat"))
    # Tied rows are interchangeable; the source partition id lets range partitioning split them.
    numbered = numbered.withColumn("origin", spark_partition_id())
    numbered = number_rows(
        numbered, ["chat"], [*_TURN_ORDER, "origin"], "number", "total"
    )
    part = floor((col("number") - 1) / part_turns)
    n_parts = ceil(col("total") / part_turns)
    long_chat_parts = materialize(
        _group_turns_by_part(numbered.withColumns({"part": part, "n_parts": n_parts}))
    )
    kernel = partial(_compute_part_matrices, costs)
    matrix = apply_arrow_udf(turns.sparkSession, col("turns.role"), kernel, _MATRIX)
    matrices = long_chat_parts.select(*_PART_KEY, matrix.alias("matrix"))
    boundary_states = _resolve_boundary_states(
        matrices, math.ceil(max_turns / part_turns), costs, part_turns
    )
    return short_chats.unionByName(lookup(long_chat_parts, boundary_states, _PART_KEY))


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from ``(conv_id, turn, role, text)`` rows.

    A valid conversation has an optional system turn followed by alternating user and assistant
    turns. Turns are merged, relabelled or preceded by empty turns at minimum total cost; no text
    is dropped. The output has one row per ``part_turns`` turns of a conversation. Concatenating
    ``text`` in ``part`` order (0-based, out of ``n_parts``) gives the rendered conversation. Each
    row also has ``reply_spans`` (character ranges of assistant replies), ``n_turns``, the repair
    counts ``n_merged``, ``n_relabelled`` and ``n_inserted``, and their total ``repair_cost``.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null text is treated as empty, and null or unknown roles are relabelled. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    if part_turns < 2:
        raise ValueError("A part needs room for at least 2 turns")
    turns = turns.select(
        struct("conv_id").alias("chat"),
        isnull("turn").alias("lacks_number"),
        "turn",
        fill_null("role", "").alias("role"),
        text_or_empty().alias("text"),
    )
    is_final = (col("part") + 1 == col("n_parts")).alias("is_final")
    rendered = apply_arrow_udf(
        turns.sparkSession,
        struct("turns", "first", "last", is_final),
        partial(_render_parts, costs, template),
        from_arrow_type(_RENDERED_TYPE).simpleString(),
    )
    cost = costs.merge * col("n_merged") + costs.insert * col("n_inserted")
    part_columns = [col(name).cast("long") for name in ("part", "n_parts")]
    return (
        _split_conversations(turns, costs, part_turns)
        .withColumn("rendered", rendered)
        .select("chat.conv_id", *part_columns, "rendered.*")
        .withColumn("repair_cost", cost + costs.relabel * col("n_relabelled"))
    )

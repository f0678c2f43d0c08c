"""Conversation repair: the cheapest edits after which user and assistant take turns, behind an optional system turn."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens.llm.common import saved

#: Cost of each edit; a truncated turn that is not deleted adds TRUNCATED.
COSTS = {"Delete": 4, "Insert": 3, "Keep": 0, "Rerole": 3}
TRUNCATED = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Shortest segment; longer conversations have segments of the square root of their length.
LEAST_SEGMENT = 64

# What has been given so far is a state: 0 nothing, 1 a system turn, 2 a user turn, 3 an assistant turn.
GIVES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed turn gets in each state, and the state after it.
DUE = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
#: Costs and edits that complete a conversation after its last turn.
CLOSING_COSTS = (0, 2 * COSTS["Insert"], COSTS["Insert"], 0)
CLOSING = ("", "IuIa", "Ia", "")
NEVER = 1 << 50


def remembered(function: Callable) -> Callable:
    """``function`` with its results kept: few combinations of arguments ever occur.  Unlike the standard one it can travel to tasks."""
    known = {}

    @wraps(function)
    def call(*arguments):
        if arguments not in known:
            known[arguments] = function(*arguments)
        return known[arguments]

    return call


def options(kind: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state, in ASCII order: edit and role initial, cost, next state.

    ``kind`` is the initial of the turn's role, in upper case if the turn is truncated; ``-`` must be deleted.
    """
    yield "D ", COSTS["Delete"], state
    if kind == "-":
        return
    whole, extra = kind.lower(), TRUNCATED * kind.isupper()
    if whole in GIVES[state]:
        yield f"K{whole}", COSTS["Keep"] + extra, GIVES[state][whole]
    role, after = DUE[state]
    yield f"R{role}", COSTS["Rerole"] + extra, after


@remembered
def costs_before(kind: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Least costs from each state before a turn, given those after it: less their minimum, and the minimum."""
    costs = [min(cost + after[to] for _, cost, to in options(kind, state)) for state in range(4)]
    for _ in range(2):  # of more insertions in a row, two could be left out
        costs = [min(cost, COSTS["Insert"] + costs[DUE[state][1]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(min(cost - least, NEVER) for cost in costs), least


@remembered
def tight_edits(kind: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """ASCII-least edits up to and including a turn that cost no more than the least, and the state after them."""
    before, least = costs_before(kind, after)
    done = ""
    while True:
        left = before[state] + least
        role, to = DUE[state]
        ways = [*options(kind, state), (f"I{role}", COSTS["Insert"], None)]
        edit, _, after_turn = min(way for way in ways if way[1] + (before[to] + least if way[2] is None else after[way[2]]) == left)
        done += edit
        if after_turn is not None:
            return done, after_turn
        state = to


def segment_costs(kinds: str) -> list[int]:
    """Least cost from each state before a segment to each state after it, 16 numbers."""
    table = []
    for end in range(4):
        costs, total = tuple(0 if state == end else NEVER for state in range(4)), 0
        for kind in reversed(kinds):
            costs, least = costs_before(kind, costs)
            total += least
        table.append([min(cost + total, NEVER) for cost in costs])
    return [table[end][start] for start in range(4) for end in range(4)]


def checkpoints(segments: list[list[int]]) -> list[list[int]]:
    """State costs after each segment of a conversation, from the segments' costs, last to first."""
    after, stored = list(CLOSING_COSTS), []
    for costs in reversed(segments):
        stored.append(after)
        before = [min(costs[4 * start + end] + after[end] for end in range(4)) for start in range(4)]
        after = [cost - min(before) for cost in before]
    return stored[::-1]


def walks(kinds: str, after: list[int], last: bool) -> list[dict]:
    """Edits of each turn of a segment and the state after it, for each state before it.

    The state costs between the turns are computed anew from the checkpoint behind the segment.
    """
    behind = [tuple(after)]
    for kind in reversed(kinds[1:]):
        behind.append(costs_before(kind, behind[-1])[0])
    ways = []
    for state in range(4):
        edits = []
        for kind, costs in zip(kinds, reversed(behind), strict=True):
            done, state = tight_edits(kind, costs, state)
            edits.append(done)
        if last:
            edits[-1] += CLOSING[state]
        ways.append({"edits": edits, "state": state})
    return ways


def entry_states(ends: list[list[int]]) -> list[int]:
    """The state before each segment of a conversation, from the states that each segment leads to."""
    states = [0]
    for to in ends[:-1]:
        states.append(to[states[-1]])
    return states


def repair(turns: DataFrame) -> DataFrame:
    """Edits that make every conversation's roles read ``system? (user assistant)+``, or leave it empty.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns stand in
    the order of ``turn`` (nulls first), then of role and text.  A null role or text counts as one space, and null
    ids are one conversation.  A turn's ``fault`` is ``blank``, else ``duplicate`` (same role and text as an
    earlier one), else ``truncated`` (no closing mark).  Blank and duplicate turns are deleted; of equally
    cheap edits, those whose initials come first in ASCII order are taken.

    A row comes back for each edit, in the order of ``place`` and ``step``: ``edit`` (``K``eep, ``R``erole,
    ``D``elete, ``I``nsert), ``role`` and ``text`` after it (those of the deleted turn for ``D``), ``was`` (the role
    before it, null for ``I``), ``turn`` and ``fault``.  All but ``D`` rows are the repaired conversation.

    A conversation of n turns is worked on as segments of about sqrt(n) turns.  No task needs more than a segment
    and one small row for each segment, so the length of a conversation has no bound.
    """
    blank_as = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank_as).alias("role"), F.coalesce("text", blank_as).alias("text"))
    near = F.substring("text", 1, 50)  # rows that agree so far land in the same task, which then puts them in full order
    placed = saved(rows.repartitionByRange("conv_id", "turn", "role", near).sortWithinPartitions(
        "conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")

    firsts = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("first")).select("first")
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(ending == "", "blank").when(F.col("first").isNull(), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))), F.lit("x"))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    kinds = saved(placed.join(firsts, F.col("place") == F.col("first"), "left").select(
        "conv_id", "place", "role", fault.alias("fault")).select("conv_id", "place", "fault", kind.alias("kind")), "turn-kinds")

    longest = kinds.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    bits = max(LEAST_SEGMENT, isqrt(longest)).bit_length()
    in_order = F.array_sort(F.collect_list(F.struct("place", "kind", "fault")))
    segments = saved(kinds.groupBy("conv_id", F.shiftright("place", bits)).agg(in_order.alias("of")).select(
        "conv_id", F.col("of.place").alias("places"), F.col("of.fault").alias("faults"), F.array_join("of.kind", "").alias("kinds")
    ).withColumn("at", F.col("places")[0]), "segments")

    costs = segments.select("conv_id", "at", _native(segment_costs, "array<bigint>")("kinds").alias("costs"))
    chained = _by_conversation(costs, "costs").select("at", _native(checkpoints, "array<array<bigint>>")("costs").alias("after"),
                                                      F.transform("at", lambda a: a == F.element_at("at", -1)).alias("last"))
    after = chained.select(F.inline(F.arrays_zip("at", "after", "last")))
    ways = saved(segments.join(after, "at").withColumn(
        "ways", _native(walks, "array<struct<edits:array<string>,state:int>>")("kinds", "after", "last")), "edits-by-state")
    entered = _by_conversation(ways.select("conv_id", "at", F.col("ways.state").alias("ends")), "ends").select(
        "at", _native(entry_states, "array<int>")("ends").alias("state")).select(F.inline(F.arrays_zip("at", "state")))
    chosen = ways.join(entered, "at").select("places", "faults", F.col("ways")[F.col("state")]["edits"].alias("edits"))
    edits = chosen.select(F.inline(F.arrays_zip("places", "faults", "edits"))).withColumnRenamed("places", "place")

    steps = placed.join(edits, "place").select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), 1)).alias("step", "one"))
    edit, given = F.left("one", F.lit(1)), F.when(F.right("one", F.lit(1)) == "u", "user").otherwise("assistant")
    own = edit != "I"
    return steps.select(
        "conv_id", F.when(own, F.col("turn")).alias("turn"), "place", "step", edit.alias("edit"),
        F.when(edit.isin("K", "D"), F.col("role")).otherwise(given).alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.col("role")).alias("was"), F.when(own, F.col("faults")).alias("fault"))


def _by_conversation(segments: DataFrame, column: str) -> DataFrame:
    """One row for each conversation, with ``at`` and ``column`` of its segments in order."""
    ordered = F.array_sort(F.collect_list(F.struct("at", column)))
    return segments.groupBy("conv_id").agg(ordered.alias("of")).select(F.col("of.at").alias("at"), F.col(f"of.{column}").alias(column))


def _native(function, kind: str):
    """A function of plain values as a column function, fed by Arrow batches."""
    return F.udf(function, kind, useArrow=True)


def audit(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` in ``conversations``: its faults, the edits of ``repair`` and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other, both before
    the repair.  ``audit`` has the edits' initials.  ``repaired_sha256`` is the SHA-256 of the repaired turns as
    ``role:text`` lines.  A conversation without turns has zeros, an empty audit and the empty text's digest.
    The digest must read a conversation in order: one task does so, row by row, without holding it.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = StructType([edits.schema["conv_id"]])
    for name in (*counts, "audit", "repaired_sha256"):
        fields = fields.add(name, "long" if name in counts else "string")
    need = ["conv_id", "turn", "place", "step", "edit", "role", "text", "was", "fault"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(name).to_pylist() for name in need), strict=True):
                if current is None or current.conv_id != row[0]:
                    if current is not None:
                        done.append(current.result())
                    current = _Reader(row[0])
                current.add(*row[1:2], *row[4:])
            yield _table(done, batch.schema.field("conv_id"))
        if current is not None:
            yield _table([current.result()], batch.schema.field("conv_id"))

    def _table(done: list[tuple], key: pa.Field) -> pa.RecordBatch:
        kinds = [key.type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        columns = list(zip(*done, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["conv_id", *counts, "audit", "repaired_sha256"])

    found = edits.select(need).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(read, fields)
    every = conversations.select(F.col("conv_id").alias("listed")).distinct()
    return every.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("listed").alias("conv_id"), *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))


class _Reader:
    """Counts and digest of one conversation, fed edit by edit."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.digest, self.edits = conv_id, sha256(), []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.latest = None
        self.numbers = self.illegal = self.cost = 0
        self.before, self.started = None, False

    def add(self, turn, edit, role, text, was, fault) -> None:
        self.edits.append(edit)
        self.cost += {name[0]: cost for name, cost in COSTS.items()}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.latest:
                self.first, self.latest, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            self.illegal += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
            self.before = was[:1]
        if edit != "D":
            self.digest.update((("\n" if self.started else "") + f"{role}:{text}").encode())
            self.started = True

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.numbers
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()

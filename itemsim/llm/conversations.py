"""Repairing conversations whose turns are lost, doubled, empty, cut short or out of turn.

A sound conversation has no turn at all, or an optional ``system`` turn and then
pairs of a ``user`` and an ``assistant`` turn.  Each turn of a damaged one is kept,
gets another role or is deleted, and empty turns are inserted where one is missing.
The cheapest repair is taken, and of several the one whose edits, written as a word
of the letters below, come first in ASCII order.

How it works: turns are numbered across all tasks, so that a long conversation is
no single task's work.  One character a turn then says what matters for its
repair: whose turn it is and what is wrong with it.  On that short text
the cost to the end is computed from the last turn backwards.  The edits on some
cheapest repair are the nodes of a graph.  They are ranked by the next edit, then by
the next 2, 4, 8, ... through pointers that double their reach, and the least ranked
path is read off the same pointers.

Defined cases: null roles and texts count as one space, which is a blank text and
nobody's turn.  Turns are taken by number, null first, equal numbers by role, then by text
hash.  Rows without conversation id form one conversation.  Other columns are left out.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.lines import SPACES
from itemsim.operators.ranking import position_index

FAULTS = ("blank", "duplicate", "truncated")
#: Letters of the edits: delete, insert an empty turn, keep, and give another role.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Turns whose marks are put together at once, and turns searched at once.
PIECE, BLOCK = 4096, 1 << 16

# States of a repaired conversation: nothing yet, after the system's, a user's, an assistant's turn.
_NEXT = (2, 2, 3, 2)
_FAR = 1 << 20


def _row_edits(mark: int, state: int) -> dict[str, tuple[int, int]]:
    """What may be done with a turn in a state: edit -> (cost, state after it)."""
    role, fault = divmod(mark, 4)
    edits = {DELETE: (DELETE_COST, state)}
    if fault in (0, 3):
        extra = TRUNCATED_COST if fault else 0
        edits[REROLE] = (REROLE_COST + extra, _NEXT[state])
        if (role == 0 and state == 0) or (role in (1, 2) and _NEXT[state] == role + 1):
            edits[KEEP] = (extra, role + 1)
    return edits


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs to the end if up to two turns may be inserted first; more never pay."""
    return tuple(min(costs[s], INSERT_COST + costs[_NEXT[s]], 2 * INSERT_COST + costs[_NEXT[_NEXT[s]]]) for s in range(4))


@functools.cache
def _costs() -> _Costs:
    return _Costs()


class _Costs:
    """The costs from the four states to the end, as steps from turn to turn.

    Only the differences between the four costs matter for what is best, and they are
    small, so that few quadruples exist.  ``steps[q][mark]`` is the quadruple before a
    turn if ``q`` comes after it, and how much its least cost is above that of ``q``.
    ``arcs[q * 16 + mark, state, edit]`` says where an edit leads that a cheapest repair may use,
    as 4 for the next turn plus the state, or -1; the last row is for the end.
    """

    def __init__(self) -> None:
        end = _with_inserts([0, _FAR, _FAR, 0])
        self.quadruples, self.steps, arcs = [end], [], []
        for after in self.quadruples:
            self.steps.append([])
            for mark in range(16):
                edits = [{e: (cost + after[to], 4 + to) for e, (cost, to) in _row_edits(mark, s).items()} for s in range(4)]
                before = _with_inserts([min(e.values())[0] for e in edits])
                arcs.append(self._best(before, edits))
                least = min(before)
                relative = tuple(c - least for c in before)
                if relative not in self.quadruples:
                    self.quadruples.append(relative)
                self.steps[-1].append((self.quadruples.index(relative), least))
        self.end = len(arcs)
        self.arcs = np.array([*arcs, self._best(end, [{} for _ in range(4)])], np.int8)

    @staticmethod
    def _best(costs: tuple[int, ...], edits: list[dict]) -> list[list[int]]:
        every = [e | {INSERT: (INSERT_COST + costs[_NEXT[s]], _NEXT[s])} for s, e in enumerate(edits)]
        return [[e[x][1] if x in e and e[x][0] == costs[s] else -1 for x in EDITS] for s, e in enumerate(every)]

    def walk(self, marks: bytes) -> tuple[int, np.ndarray]:
        """Cost of the cheapest repair, and the rows of ``arcs`` for each turn and the end."""
        at, total, after = 0, 0, bytearray(len(marks))
        for i in range(len(marks) - 1, -1, -1):
            after[i] = at
            at, more = self.steps[at][marks[i]]
            total += more
        rows = np.frombuffer(after, np.uint8).astype(np.int64) * 16 + np.frombuffer(marks, np.uint8)
        return total + self.quadruples[at][0], np.append(rows, self.end)


def _paths(arcs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The least path from each start: number of the start, node it comes from, edit, and node it leads to.

    ``arcs[turn, state, edit]`` as in ``_Costs``; nodes are ``4 * turn + state``.
    """
    origin, edit = np.divmod(np.flatnonzero(arcs.ravel() >= 0), 4)
    goal = origin // 4 * 4 + arcs.reshape(-1, 4)[origin, edit]
    none = len(edit)
    # Edits lie in order of their origin, then of their letter: the first of a node ranks least.
    first = np.searchsorted(origin, np.arange(4 * len(arcs) + 5))
    least = np.where(np.diff(first) > 0, first[:-1], none)
    rank, pointer = np.append(edit + 1, 0), np.append(least[goal], none)
    reach = [pointer]
    while (pointer != none).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        reach.append(pointer)
    # Of the edits at a start the least ranked one; then every path is filled in from its longest leaps down.
    choice = np.lexsort((rank[:none], origin))
    at = np.append(choice, none)[least[starts]]
    owner, step = np.flatnonzero(at != none), np.zeros((at != none).sum(), np.int64)
    at = at[owner]
    for k in range(len(reach) - 1, -1, -1):
        to = reach[k][at]
        more = to != none
        at, owner, step = np.append(at, to[more]), np.append(owner, owner[more]), np.append(step, step[more] + (1 << k))
    order = np.lexsort((step, owner))
    at = at[order]
    return owner[order], origin[at], edit[at], goal[at]


def cheapest_edits(conversations: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cost of each conversation's repair; and for every edit its conversation, letter's number, turn and new role.

    A conversation is one byte a turn: 4 times the role (0 system, 1 user, 2 assistant, 3
    other) plus the fault (0 none, 1 blank, 2 duplicate, 3 truncated).  New roles are numbered alike.
    """
    costs = _costs()
    walked = [costs.walk(c) for c in conversations]
    rows = np.concatenate([w[1] for w in walked]) if walked else np.zeros(0, np.int64)
    begins = np.cumsum([0, *(len(w[1]) for w in walked)])
    parts, state = [], 0
    for low in range(0, len(rows), BLOCK):
        high = min(low + BLOCK, len(rows))
        first, last = np.searchsorted(begins, [low, high])
        own = np.arange(first, last)
        starts = (begins[own] - low) * 4
        if begins[first] > low:
            # The block begins within a conversation, in the state that the block before led to.
            own, starts = np.append(first - 1, own), np.append(state, starts)
        owner, origin, edit, goal = _paths(costs.arcs[rows[low:high]], starts)
        turn = origin // 4 + low - begins[own[owner]]
        parts.append((own[owner], edit, turn, goal % 4 - 1))
        if len(goal) and goal[-1] // 4 == high - low:
            state = goal[-1] % 4
    return [w[0] for w in walked], *(np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in range(4))


_REPAIR = "struct<illegal:bigint,cost:bigint,audit:string,edits:array<struct<edit:string,place:bigint,role:string>>>"


def _repair(marks: pa.Array) -> pa.Array:
    texts = [(np.frombuffer(t.encode(), np.uint8) - 65).tobytes() for t in marks.to_pylist()]
    cost, owner, edit, turn, role = cheapest_edits(texts)
    letters = pa.array(list(EDITS)).take(pa.array(edit))
    bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    same = np.isin(edit, [EDITS.index(KEEP), EDITS.index(DELETE)])
    roles = pa.array(["system", "user", "assistant", None]).take(pa.array(np.where(same, 3, role)))
    edits = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([letters, pa.array(turn), roles], ["edit", "place", "role"]))
    audits = ["".join(EDITS[e] for e in edit[a:b]) for a, b in zip(bounds.to_pylist(), bounds.to_pylist()[1:])]
    legal = {(0, 1), (1, 2), (2, 1)}
    illegal = [sum((a >> 2, b >> 2) not in legal for a, b in zip(t, t[1:])) for t in texts]
    return pa.StructArray.from_arrays([pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audits, pa.string()), edits], ["illegal", "cost", "audit", "edits"])


def number_turns(rows: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``id`` (the conversation's, in a struct), ``place`` from 0, ``turn``, ``role``, ``text`` and ``fault``.

    The first fault that applies counts: ``blank`` without a character that is no white space, ``duplicate``
    if an earlier turn has the same role and text, ``truncated`` if the last such character is none of ``.!?``.
    """
    space = F.lit(" ")
    turns = rows.select(F.struct(F.col(conversation).alias("id")).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), space).alias("role"),
                        F.coalesce(F.col(text), space).alias("text")).withColumn("same", F.sha2("text", 256))
    turns = position_index(turns, [F.col("turn").asc_nulls_first(), "role", "same"], by=["id"], name="place")
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    said = turns.select("id", "role", "same", "place", "turn", "text", ending.alias("ending"))
    seen = said.where("ending != ''").groupBy("id", "role", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    return said.join(seen, ["id", "role", "same"], "left").select("id", "place", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``number_turns``: missing numbers, faults, the cheapest repair's cost, audit and edits."""
    def place_in(names: tuple[str, ...], value: Column) -> Column:
        return F.coalesce(F.array_position(F.lit(list(names)), value), F.lit(0)).cast("int")

    initial = F.array_position(F.lit(["s", "u", "a"]), F.left("role", F.lit(1))).cast("int")
    mark = F.char(65 + 4 * F.when(initial > 0, initial - 1).otherwise(3) + place_in(FAULTS, F.col("fault")))

    def joined(place: str, piece: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, piece))), lambda p: p[piece]), "")

    pieces = (turns.select("id", "place", "fault", mark.alias("mark")).groupBy("id", F.floor(F.col("place") / PIECE).alias("piece"))
              .agg(joined("place", "mark").alias("marks"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS]))
    whole = pieces.groupBy("id").agg(joined("piece", "marks").alias("marks"), *[F.sum(f).alias(f) for f in FAULTS])
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("id").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))
    return whole.join(gaps, "id").select("id", "gaps", *FAULTS, F.arrow_udf(_repair, _REPAIR)("marks").alias("repair")).select("id", "gaps", *FAULTS, "repair.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that are left, with those inserted: ``id``, ``step`` (ascending), ``role`` and ``text``."""
    edits = plans.select("id", F.posexplode("edits").alias("step", "e")).select("id", "step", "e.*").where(F.col("edit") != DELETE)
    inserted = edits.where(F.col("edit") == INSERT).select("id", "step", "role", F.lit("").alias("text"))
    old = turns.select("id", "place", F.col("role").alias("old"), "text")
    left = edits.where(F.col("edit") != INSERT).join(old, ["id", "place"]).select("id", "step", F.coalesce("role", "old").alias("role"), "text")
    return left.unionByName(inserted)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksums of conversations whose lines arrive in order; only one line is held at a time."""
    current, whole = None, None
    for batch in batches:
        kind, ids, hashes = batch["id"].type, [], []
        for conversation, line in zip(batch["id"].to_pylist(), batch["line"].to_pylist()):
            if whole and conversation == current:
                whole.update(b"\n" + line.encode())
                continue
            if whole:
                ids.append(current)
                hashes.append(whole.hexdigest())
            current, whole = conversation, hashlib.sha256(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["id", "repaired_sha256"])
    if whole:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([whole.hexdigest()])], ["id", "repaired_sha256"])


def checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, written as lines ``role:text``.

    A checksum needs its lines one after another, so one task reads a whole conversation.
    """
    lines = turns.select("id", "step", F.concat_ws(":", "role", "text").alias("line")).repartition("id").sortWithinPartitions("id", "step")
    kind = turns.schema["id"].dataType.simpleString()
    return lines.select("id", "line").mapInArrow(_hashes, f"id {kind}, repaired_sha256 string")


def repair_report(rows: DataFrame, *, conversation: str = "conv_id", **columns: str) -> DataFrame:
    """What was wrong with each conversation, its cheapest repair and the checksum of the result."""
    turns = number_turns(rows, conversation=conversation, **columns)
    plans = plan_repairs(turns).checkpoint()
    sums = checksums(repaired_turns(turns, plans))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return plans.join(sums, "id", "left").select(F.col("id.id").alias(conversation), "gaps", *FAULTS, "illegal", "cost", "audit",
                                                 F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))

"""Conversation repair against a search through all repairs, on made-up damaged turns."""

import hashlib
import heapq
import random

import pytest

from itemsim.llm import conversations

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Cost, audit and transcript by uniform-cost search; ``turns`` are (role, text, fault)."""
    heap, done = [(0, "", 0, "", [])], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in follows:
                heapq.heappush(heap, (cost + 3, audit + "I", at, role[0], [*out, f"{role}:"]))
        if at < len(turns):
            old, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                for role, more, letter in (("user", 3, "R"), ("assistant", 3, "R"), (old, 0, "K")):
                    if role[:1] and role[0] in follows:
                        heapq.heappush(heap, (cost + more + extra, audit + letter, at + 1, role[0], [*out, f"{role}:{text}"]))


def expected(rows):
    rows = sorted(((t, r or " ", x or " " if x is None else x) for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, turns = set(), []
    for _, role, text in rows:
        ending = text.rstrip(SPACE)[-1:]
        turns.append((role, text, "blank" if not ending else "duplicate" if (role, text) in seen else None if ending in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [sum(f == fault for *_, f in turns) for fault in conversations.FAULTS]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = cheapest(turns)
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def damaged_rows():
    """Random turns with every fault, odd roles, null values and repeated numbers."""
    r = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "cut sho", "", " \n", None, "Well. \t", "one\nmore.", "Ünd.", "?"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "u", "System"]
    rows = []
    for conversation in [*range(150), None]:
        turns = range(r.randint(1, 9))
        rows += [(conversation, r.choice([t, t, t, t + 1, None]), r.choice(roles), f"{t} {x}" if (x := r.choice(texts)) and r.random() < 0.7 else x) for t in turns]
    return rows + [(500, i, "user" if i % 2 else "assistant", f"{i} said.") for i in range(700)] + [(501, 1, "user", "x" * 200_000 + ".")]


@pytest.mark.parametrize("block, piece", [(1 << 16, 4096), (50, 7)])
def test_report_equals_search_through_all_repairs(spark, monkeypatch, block, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = damaged_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, id string, place int")
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert found == {c: expected(g) for c, g in groups.items()}


def test_long_conversation_in_blocks():
    r = random.Random(2)
    marks = bytes(r.randrange(16) for _ in range(conversations.BLOCK + 5000))
    cost, _, edit, turn, _ = conversations.cheapest_edits([marks])
    fees = {"D": 4, "I": 3, "K": 0, "R": 3}
    letters = [conversations.EDITS[e] for e in edit]
    assert cost == [sum(fees[x] + (3 if x in "KR" and marks[t] % 4 == 3 else 0) for x, t in zip(letters, turn))]
    assert [t for x, t in zip(letters, turn) if x != "I"] == list(range(len(marks)))


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []

"""Shared users, list evaluation and recommendations against plain Python on small made-up tables."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from itemsim.operators import cooccurrence
from itemsim.operators.cooccurrence import co_used_neighbours, shared_users
from itemsim.plans import served


def baskets():
    """Many users with few items, and one who has them all."""
    r = random.Random(3)
    items = [f"i{n}" for n in range(70)]
    used = {(seg, f"u{u}", i) for seg in ("app", "game") for u in range(40) for i in r.sample(items, r.randint(1, 6))}
    return used | {("app", "all", i) for i in items}


@pytest.mark.parametrize("basket", [256, 7, 1])
def test_co_used_neighbours_with_a_very_active_user(spark, basket):
    used = baskets()
    owners = defaultdict(set)
    for seg, user, item in used:
        owners[seg, item].add(user)
    pairs = {(s, *sorted((a, b))): len(owners[s, a] & owners[s, b]) for (s, a), (t, b) in combinations(owners, 2) if s == t}
    table = spark.createDataFrame(sorted(used), "segment string, user string, item string")
    found = {tuple(r)[:3]: r.shared_users for r in shared_users(table, basket=basket).collect()}
    assert found == {p: n for p, n in pairs.items() if n}

    near = defaultdict(list)
    for (s, a, b), n in pairs.items():
        score = n / math.sqrt(len(owners[s, a]) * len(owners[s, b]))
        if n:
            near[s, a].append((-math.floor(score * 1e6 + 0.5), b, n))
            near[s, b].append((-math.floor(score * 1e6 + 0.5), a, n))
    want = {(s, i, rank, b, n) for (s, i), rows in near.items() for rank, (_, b, n) in enumerate(sorted(rows)[:4], 1)}
    assert {tuple(r)[:5] for r in co_used_neighbours(table, 4, basket=basket).collect()} == want


def test_hit_rates_use_the_last_run_before_the_day(spark):
    events = [("u", "a", "1", 2), ("u", "b", "2", 3), ("u", "a", "3", 4), ("u", "c", "4", 9), ("v", "b", "1", 4), ("v", "a", "1", 5), ("v", "a", "0", 6)]
    trials = served.next_item_trials(spark.createDataFrame([(u, i, t, "app", d) for u, i, t, d in events * 2], "user string, item string, ts string, segment string, stat_date long"))
    # u: a, b (day 3), c (day 9); v: a (first at time 0, day 6), b (day 4).
    assert Counter(map(tuple, trials.collect())) == Counter({("app", 3, "a", "b"): 1, ("app", 9, "b", "c"): 1, ("app", 4, "a", "b"): 1})
    # No run on days 4 to 7; on day 8 b has no list, so that its older one is not in force.
    lists = [("a", "x,b", 3), ("a", "b", 3), ("a", "", 2), ("b", "c", 3), ("a", "c", 8), ("b", "c", 9)]
    rates = served.hit_rates(trials, spark.createDataFrame(lists, "items string, simitems string, stat_date long"))
    assert {tuple(r) for r in rates.collect()} == {(3, "app", 1, 1, 0, 0.0, 0.0), (4, "app", 1, 1, 1, 1.0, 1.0), (9, "app", 1, 0, 0, 0.0, 0.0)}
    none = served.hit_rates(trials, spark.createDataFrame([], "items string, simitems string, stat_date long"))
    assert {tuple(r)[2:5] for r in none.collect()} == {(1, 0, 0)}


def test_recommendations_match_votes(spark):
    r = random.Random(8)
    items = [f"i{n}" for n in range(30)]
    members = [(r.choice(["app", "game"]), i) for i in items] + [("app", "i1"), ("game", "i1")]
    history = [(s, f"u{u}", i) for u in range(25) for s, i in r.sample(members, 6)]
    lists = [(i, ",".join(r.sample(items, 5)), 7) for i in items + items[:5]] + [(items[0], "", 7), (items[1], "i2,i3", 6), (items[2], ",i4,,gone", 7)]
    place = {}
    for item, near, day in lists:
        for at, n in enumerate((x for x in near.split(",") if x), 1):
            if day == 7:
                place[item, n] = min(at, place.get((item, n), at))
    want = set()
    for segment, user in {h[:2] for h in history}:
        mine = {i for s, u, i in history if (s, u) == (segment, user)}
        any_segment = {i for _, u, i in history if u == user}
        votes = defaultdict(list)
        for (item, n), at in place.items():
            if item in mine and n not in any_segment and (segment, n) in members:
                votes[n].append(at)
        ranked = sorted(votes, key=lambda n: (-len(votes[n]), min(votes[n]), n))
        want |= {(segment, user, rank, n, len(votes[n])) for rank, n in enumerate(ranked[:3], 1)}
    found = served.recommendations(spark.createDataFrame(history * 2, "segment string, user string, item string"),
                                   spark.createDataFrame([(i, n, 20240600 + d) for i, n, d in lists], "items string, simitems string, stat_date long"),
                                   spark.createDataFrame(members, "segment string, item string"), 20240607, 3)
    assert {tuple(x) for x in found.collect()} == want


def test_recommendations_are_dealt_to_more_tasks_as_histories_grow(spark, monkeypatch):
    monkeypatch.setattr(served, "HISTORY_ROWS", 2)
    history = [("app", f"u{u}", f"i{i}") for u in range(30) for i in range(4)]
    found = served.recommendations(spark.createDataFrame(history, "segment string, user string, item string"),
                                   spark.createDataFrame([("i1", "i2,i7", 20240607), ("i2", "i7,i8", 20240607)], "items string, simitems string, stat_date long"),
                                   spark.createDataFrame([("app", f"i{i}") for i in range(9)], "segment string, item string"), 20240607, 3)
    assert found.rdd.getNumPartitions() == len(history) // 2
    assert {tuple(r) for r in found.collect()} == {("app", f"u{u}", *r) for u in range(30) for r in ((1, "i7", 2), (2, "i8", 1))}


def test_co_used_neighbours_write_no_pairs(spark):
    """Every two of 600 items share a user, but only the best neighbours leave the tasks that count."""
    used = spark.createDataFrame([("app", "all", f"i{i:03}") for i in range(600)], "segment string, user string, item string")
    coded = cooccurrence._coded(used, ["segment"])
    assert cooccurrence._shared(used, coded, ["segment"], 256, 4).count() == 600 * 4


def test_co_used_neighbours_of_an_item_that_all_have(spark, monkeypatch):
    used = spark.createDataFrame(sorted(baskets() | {("app", f"u{u}", "i0") for u in range(40)}), "segment string, user string, item string")
    want = set(map(tuple, co_used_neighbours(used, 4).collect()))
    monkeypatch.setattr(cooccurrence, "TASK_ITEMS", 20)
    assert set(map(tuple, co_used_neighbours(used, 4).collect())) == want

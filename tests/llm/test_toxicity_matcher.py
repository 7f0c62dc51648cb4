"""The automaton accepts exactly the terms and what is one edit away."""

import itertools

import pyarrow as pa

from itemsim.llm.texts import slices
from itemsim.llm.toxicity import Matcher


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matcher_equals_edit_distance():
    terms = {"abab": True, "bab": False, "aacb": True}
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abcx", repeat=n)]
    (texts,) = slices(pa.array([" ".join(words)]))
    starts, ends, _, _, edits = Matcher.of(terms).match(texts)
    found = {bytes(texts.data[a:b]).decode(): e for a, b, e in zip(starts, ends, edits)}
    expected = {}
    for w in words:
        near = [distance(w, t) for t, fuzzy in terms.items() if distance(w, t) <= fuzzy]
        if near:
            expected[w] = min(near)
    assert found == expected

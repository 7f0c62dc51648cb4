"""Finding secrets in texts: passwords, access keys and tokens.

Three strict patterns give spans that are sure.  Secrets that look a little different are
found by a conditional random field.  It tags every token of every text as the beginning of a
secret, its inside, or outside of any, by the token's shape, its neighbours, the words before
and after, and features of the whole text.  A secret has no white space: the tokens of each
stretch without it are one sequence.

The field is trained on the texts themselves, where the strict patterns say what is a secret.
``scan`` takes examples from every text: all stretches with a secret, all that look a little like
one, the longest, and one of any kind.  ``train`` draws about ``TRAINING_STRETCHES`` / 2 of each of these groups.
The examples are small and are best written to a checkpoint before ``train`` uses them.  ``tag``
reads the texts again.

Defined cases: a null or empty text has no spans; texts without sure spans, or without any
other stretch, train a field that tags nothing.
"""

from __future__ import annotations

import functools
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
OTHER = "other"
TRAINING_STRETCHES = 4000
#: Tokens of a stretch that are used in training.
TRAINING_TOKENS = 48
WEIGHTS = 1 << 16
OUTSIDE, BEGIN, INSIDE = range(3)
#: Groups of stretches to learn from.
ANY, LONG, NOTABLE, SECRET = 1, 2, 3, 4

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_NAMES = ("password", "passwd", "secret", "token", "api")
#: A digit, or a capital after a small letter: stretches with one look a little like a secret if they are not short.
_NOTABLE = re.compile("[0-9]|(?<=[a-z])[A-Z]")
NOTABLE_STRETCH = 8
#: Characters of texts, and tokens, that are worked on together.
CHARACTERS_AT_ONCE, TOKENS_AT_ONCE = 1 << 19, 1 << 17
#: Classes of characters; white space has none.
DIGIT, HEX_LETTER, SMALL, CAPITAL, OTHER_LETTER, SIGN = (1 << i for i in range(6))
#: Odd numbers that spread the values of each feature, and the characters of a word, over all numbers of 64 bits.
_SPREAD = np.random.default_rng(7).integers(0, 1 << 63, (2, 16), np.uint64) * 2 + 1
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_EXAMPLE = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("tags", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))])
_SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
_EXAMPLE_TYPE = "array<struct<start:bigint,kind:int,tags:array<int>,features:array<int>>>"
FEATURES = 12


def sure_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the secret itself, by start, then by kind; leftmost matches, none retried."""
    lower = text.lower()
    named = _ASSIGN.finditer(text) if any(n in lower for n in _NAMES) else ()
    spans = [("assign", *m.span(), m.start(1)) for m in named if len(m[1]) >= 12]
    spans += [(kind, *m.span(), m.start()) for kind, p in (("access", _ACCESS), ("hex", _HEX)) for m in p.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class Covered:
    """The places that spans cover; overlapping spans are one part."""

    def __init__(self, spans: list[tuple[int, int]]) -> None:
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def part(self, start: int, end: int) -> int | None:
        """Number of the first part that overlaps a span."""
        i = bisect_right(self.ends, start)
        return i if i < len(self.ends) and self.starts[i] < end else None


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    every = [chr(i) for i in range(0x110000)]
    out = np.array([0 if c.isspace() else OTHER_LETTER if c.isalnum() or c == "_" else SIGN for c in every], np.uint8)
    for low, high, kind in (("0", "9", DIGIT), ("a", "f", HEX_LETTER), ("g", "z", SMALL), ("A", "Z", CAPITAL)):
        out[ord(low):ord(high) + 1] = kind
    return out


class Words:
    """Facts of words that lie end to end, with the place where each begins; the last row is that of no word.

    ``shape`` holds the classes in a word, its first one and how often they change (at most 3); ``known`` stands for
    the word itself if it is short, else for its shape.
    """

    def __init__(self, letters: np.ndarray, kinds: np.ndarray, begins: np.ndarray) -> None:
        sizes = np.diff(np.append(begins, len(letters)))
        changes = np.append(kinds[1:] != kinds[:-1], False)
        changes[begins[1:] - 1] = False
        place = np.arange(len(letters)) - np.repeat(begins, sizes)
        self.first = np.append(kinds[begins], 0).astype(np.uint64)
        self.size = np.append(np.minimum(sizes, 63), 0).astype(np.uint64)

        def over(how: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.append(how.reduceat(values, begins) if len(begins) else values, 0).astype(np.uint64)

        self.variety = np.bitwise_count(over(np.bitwise_or, np.uint64(1) << (letters & 63))).astype(np.uint64)
        turns = np.minimum(over(np.add, changes.astype(np.int64)), 3)
        self.shape = over(np.bitwise_or, kinds) + (self.first << 6) + (turns << 12)
        self.known = np.where(self.size < 12, over(np.add, (letters + 1) * _SPREAD[1][place & 15]), self.shape)


class Tokens:
    """The tokens of some texts, laid end to end with a line break between them.

    A token is a run of letters and digits, or a single sign.  ``starts`` and ``ends`` are places in the joined text
    ``whole``, where text ``i`` begins at ``texts[i]``.  Stretch ``i`` has the tokens from ``bounds[i]`` to
    ``bounds[i + 1]`` and lies in text ``owner[i]``.
    """

    def __init__(self, texts: list[str]) -> None:
        self.whole = "\n".join(texts)
        letters = np.frombuffer(self.whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _classes()[letters]
        solid, joins = kinds > 0, (kinds > 0) & (kinds < SIGN)
        goes_on = joins[1:] & joins[:-1]
        self.starts = np.flatnonzero(solid & ~np.append(False, goes_on)[:len(solid)])
        self.ends = np.flatnonzero(solid & ~np.append(goes_on, False)[:len(solid)]) + 1
        self.texts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        first = np.append(True, self.starts[1:] > self.ends[:-1])[:len(self.starts)]
        self.bounds = np.append(np.flatnonzero(first), len(first))
        self.stretch = np.cumsum(first) - 1
        self.owner = np.searchsorted(self.texts, self.starts[first], "right") - 1
        sizes = self.ends - self.starts
        begins = np.cumsum(sizes) - sizes
        letters, kinds = letters[solid].astype(np.uint64), kinds[solid]
        letters[kinds == CAPITAL] += 32
        self.words, self.around = Words(letters, kinds, begins), Words(letters, kinds, begins[first])
        # A feature of the whole text: how much it looks like code or settings.
        self.signs = np.array([min(7, int(1000 * sum(map(t.count, "={};_")) / max(len(t), 1))) for t in texts], np.uint64)

    def features(self, at: np.ndarray) -> np.ndarray:
        """Features of the tokens ``at`` as places in the field's weights."""
        stretch, words = self.stretch[at], self.words
        owner, first, last = self.owner[stretch], self.bounds[stretch] == at, self.bounds[stretch + 1] == at + 1

        def near(step: int) -> np.ndarray:
            """The stretch so many places further on, if it is in the same text."""
            other = np.clip(stretch + step, -1, len(self.owner))
            return self.around.known[np.where(np.append(self.owner, -1)[other] == owner, other, -1)]

        signs, shape, before = self.signs[owner], words.shape[at], near(-1)
        named = [shape, words.size[at] // 4, words.variety[at] // 3, words.known[at], words.known[np.where(first, -1, at - 1)], words.known[np.where(last, -1, at + 1)],
                 before, before * 31 + near(-2), near(1), signs, shape * 8 + signs, words.first[at] * 4 + (2 * first + last).astype(np.uint64)]
        return np.stack([(x + 1) * spread >> 48 for x, spread in zip(named, _SPREAD[0])]).astype(np.int64).T

    def tags(self, secrets: Covered) -> np.ndarray:
        """The tags that secrets at known places give to all tokens."""
        if not secrets.starts:
            return np.zeros(len(self.starts), np.int64)
        part = np.searchsorted(secrets.ends, self.starts, "right")
        part[np.append(secrets.starts, self.texts[-1])[part] >= self.ends] = -1
        goes_on = np.append(False, part[1:] == part[:-1])[:len(part)]
        goes_on[self.bounds[:-1]] = False
        return np.where(part < 0, OUTSIDE, np.where(goes_on, INSIDE, BEGIN))

    def parts(self) -> Iterator[tuple[int, int]]:
        """Stretches with about ``TOKENS_AT_ONCE`` tokens together, as the first one and the one after the last."""
        at = 0
        while at < len(self.owner):
            to = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + TOKENS_AT_ONCE, "right")) - 1)
            yield at, to
            at = to


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, about ``CHARACTERS_AT_ONCE`` characters at a time; null is empty."""
    some, size = [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def _examples(texts: list[str]) -> list[list[dict]]:
    """Stretches of each text to learn from, with the tags that the sure spans give them."""
    tokens = Tokens(texts)
    tags = tokens.tags(Covered([(at + s[3], at + s[2]) for at, t in zip(tokens.texts.tolist(), texts) for s in sure_spans(t)]))
    size = tokens.ends[tokens.bounds[1:] - 1] - tokens.starts[tokens.bounds[:-1]] if len(tokens.owner) else tokens.owner
    kind = np.zeros(len(size), np.int64)
    # Of each text the longest stretch, and one whatever it looks like.
    low, high = (np.searchsorted(tokens.owner, np.arange(len(texts)), side) for side in ("left", "right"))
    filled = np.flatnonzero(high > low)
    kind[np.lexsort((size, tokens.owner))[high[filled] - 1]] = LONG
    kind[low[filled] + np.array([zlib.crc32(texts[i].encode()) for i in filled], np.int64) % (high - low)[filled]] = ANY
    notable = tokens.stretch[np.searchsorted(tokens.starts, [m.start() for m in _NOTABLE.finditer(tokens.whole)], "right") - 1]
    kind[notable[size[notable] >= NOTABLE_STRETCH]] = NOTABLE
    kind[tokens.stretch[tags == BEGIN]] = SECRET
    out = [[] for _ in texts]
    for i in np.flatnonzero(kind).tolist():
        at, to = tokens.bounds[i:i + 2].tolist()
        to = min(to, at + TRAINING_TOKENS)
        owner = int(tokens.owner[i])
        out[owner].append({"start": int(tokens.starts[at] - tokens.texts[owner]), "kind": int(kind[i]), "tags": tags[at:to], "features": np.arange(at, to)})
    every = [e for examples in out for e in examples]
    features = tokens.features(np.concatenate([e["features"] for e in every])) if every else None
    at = 0
    for e in every:
        to = at + len(e["tags"])
        e["features"] = features[at:to].ravel()
        at = to
    return out


def scan(docs: DataFrame, *, text: str = "text", found: str = "secrets") -> DataFrame:
    """``docs`` with the column ``found``: stretches of each text to learn from."""
    def look(texts: pa.Array) -> pa.Array:
        return pa.array([e for some in _together(texts) for e in _examples(some)], pa.list_(_EXAMPLE))

    return docs.withColumn(found, F.arrow_udf(look, _EXAMPLE_TYPE)(text))


@dataclass
class Chain:
    """A linear-chain conditional random field over the three tags.

    Sequences lie end to end; ``bounds`` says where each begins.  All sequences advance together,
    one token at a time, the longest first in order.
    """

    weights: np.ndarray
    moves: np.ndarray

    @staticmethod
    def untrained() -> Chain:
        moves = np.zeros((4, 3))
        moves[[OUTSIDE, 3], INSIDE] = -1e9
        return Chain(np.zeros((WEIGHTS, 3)), moves)

    def _tokens(self, bounds: np.ndarray) -> list[np.ndarray]:
        """The tokens at place 0, 1, ... of all sequences that reach so far, longest sequences first."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = bounds[:-1][order], sizes[order]
        return [begins[:np.searchsorted(-sizes, -i)] + i for i in range(sizes.max(initial=0))]

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest tag of each token, by Viterbi's algorithm."""
        scores = sum((self.weights[f] for f in features.T), np.zeros((len(features), 3)))
        places, back = self._tokens(bounds), np.zeros((len(scores), 3), np.int8)
        for i, at in enumerate(places):
            if i == 0:
                scores[at] += self.moves[3]
                continue
            ways = scores[places[i - 1][:len(at)], :, None] + self.moves[:3]
            back[at] = ways.argmax(1)
            scores[at] += ways.max(1)
        tags = np.zeros(len(scores), np.int8)
        for i in range(len(places) - 1, -1, -1):
            at, ahead = places[i], len(places[i + 1]) if i + 1 < len(places) else 0
            tags[at[:ahead]] = back[at[:ahead] + 1, tags[at[:ahead] + 1]]
            tags[at[ahead:]] = scores[at[ahead:]].argmax(1)
        return tags

    def fit(self, features: np.ndarray, bounds: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> Chain:
        """Raises the likelihood of ``tags`` by adaptive gradient steps over all sequences."""
        places, one = self._tokens(bounds), np.eye(3)[tags]
        squares, move_squares = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        allowed = self.moves > -1e8
        for _ in range(rounds):
            local = self.weights[features].sum(1)
            ahead, behind = local.copy(), np.zeros_like(local)
            for i, at in enumerate(places):
                ahead[at] += self.moves[3] if i == 0 else np.logaddexp.reduce(ahead[places[i - 1][:len(at)], :, None] + self.moves[:3], axis=1)
            move_slope = np.zeros_like(self.moves)
            for i in range(len(places) - 1, 0, -1):
                at, last = places[i], places[i - 1][:len(places[i])]
                rest = (local + behind)[at]
                behind[last] = np.logaddexp.reduce(self.moves[:3] + rest[:, None], axis=2)
                pairs = ahead[last, :, None] + self.moves[:3] + rest[:, None]
                pairs = np.exp(pairs - np.logaddexp.reduce(pairs.reshape(len(at), 9), axis=1)[:, None, None])
                move_slope[:3] += one[last].T @ one[at] - pairs.sum(0)
            whole = ahead + behind
            miss = one - np.exp(whole - np.logaddexp.reduce(whole, axis=1)[:, None])
            if places:
                move_slope[3] = miss[places[0]].sum(0)
            slope = np.stack([np.bincount(features.ravel(), np.repeat(miss[:, t], features.shape[1]), WEIGHTS) for t in range(3)], 1) - decay * len(bounds) * self.weights
            squares += slope ** 2
            move_squares += move_slope ** 2
            self.weights += rate * slope / np.sqrt(squares)
            self.moves += np.where(allowed, rate * move_slope / np.sqrt(move_squares), 0)
        return self


def train(scanned: DataFrame, *, key: str = "doc_id", found: str = "secrets") -> Chain:
    """A field trained on an even sample of each group of stretches, about ``TRAINING_STRETCHES`` / 2 of each."""
    stretches = scanned.select(F.xxhash64(key).alias("doc"), F.explode(found).alias("s"))
    totals = {r["kind"]: r["n"] for r in stretches.groupBy("s.kind").agg(F.count("*").alias("n")).collect()}
    if SECRET not in totals or len(totals) < 2:
        return Chain.untrained()
    # A number from 0 to 1 for each stretch; below the same share of it lies the same share of all.
    place = F.xxhash64("doc", "s.start", "s.features") / 2.0**64 + 0.5
    drawn = F.lit(False)
    for kind, n in totals.items():
        drawn |= (F.col("s.kind") == kind) & (place < TRAINING_STRETCHES / 2 / n)
    rows = sorted(stretches.where(drawn).select("s.tags", "s.features").collect())
    features = np.concatenate([r["features"] for r in rows]).reshape(-1, FEATURES)
    return Chain.untrained().fit(features, np.cumsum([0, *(len(r["tags"]) for r in rows)]), np.concatenate([r["tags"] for r in rows]))


def _tagged(texts: list[str], chain: Chain) -> list[list[dict]]:
    """The spans of each text; those of the field overlap no sure span."""
    tokens, out = Tokens(texts), [[s[:3] for s in sure_spans(t)] for t in texts]
    new = []
    for low, high in tokens.parts():
        bounds = tokens.bounds[low:high + 1]
        tags = chain.decode(tokens.features(np.arange(bounds[0], bounds[-1])), bounds - bounds[0])
        for i in np.flatnonzero(tags):
            at = bounds[0] + i
            if tags[i] == BEGIN:
                new.append([int(tokens.owner[tokens.stretch[at]]), int(tokens.starts[at]), int(tokens.ends[at])])
            else:
                new[-1][2] = int(tokens.ends[at])
    sure = {i: Covered([s[1:] for s in out[i]]) for i in {n[0] for n in new}}
    for i, start, end in new:
        span = start - int(tokens.texts[i]), end - int(tokens.texts[i])
        if sure[i].part(*span) is None:
            out[i].append((OTHER, *span))
    order = (*KINDS, OTHER).index
    return [[dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (s[1], order(s[0])))] for spans in out]


def tag(docs: DataFrame, chain: Chain, *, text: str = "text", found: str = "secrets") -> DataFrame:
    """``docs`` with ``found`` as spans: kind, start and end (exclusive, in code points), by start.

    Spans of kind ``other`` come from the field; they overlap no sure span.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def decide(texts: pa.Array) -> pa.Array:
        return pa.array([spans for some in _together(texts) for spans in _tagged(some, model.value)], pa.list_(_SPAN))

    return docs.withColumn(found, F.arrow_udf(decide, _SPAN_TYPE)(text))

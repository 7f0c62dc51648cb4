"""Finding personal data: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns give spans that are sure.  Beside them, loose generators propose
whatever looks similar: obfuscated addresses, numbers with odd separators or a
wrong check digit.  Their spans may overlap.  Boosted trees judge each proposal
by its format and context.  They learn from the corpus itself, where the strict
patterns are the positive examples, on all proposals: tasks count those with equal
features, of which there are few, and each count is a weight.  The check digit is no
feature, so numbers written like real ones score like them.
A threshold per kind is calibrated on proposals that were kept out of training.
Of the accepted proposals the best that overlap nothing are added.

Defined cases: a null or empty text has no spans; with too few examples of a kind
only its sure spans are returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MIN_EXAMPLES = 20
#: Share of the sure spans kept out of training that a threshold lets through.
RECALL = 0.98

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}(?: ?@ ?| ?[(\[{]at[)\]}] ?)[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[{]dot[)\]}] ?| ?\. ?)[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,4}(?: ?[.,] ?[0-9]{1,4}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,2}[0-9]{2,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00)?[ (]{0,2}[0-9]{1,4}(?:[ ()./-]{1,3}[0-9]{2,5}){2,4}(?![0-9])"),
}
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,sure:boolean>>"


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ outwards, in time linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.fullmatch(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def sure_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of the strict patterns by kind, then by start; leftmost matches that don't overlap within a kind."""
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return spans


def proposals(text: str) -> list[tuple[str, int, int]]:
    """What the loose generators propose; spans of different kinds may overlap."""
    return [(kind, *m.span()) for kind, p in _LOOSE.items() for m in p.finditer(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, before, after = text[start:end], text[start - 1:start], text[end:end + 1]
    groups = re.findall(r"[0-9]+", span)
    return [float(x) for x in (
        KINDS.index(kind), len(span), sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        span.count(" "), span.count("."), span.count("-"), span.count("@"), span.startswith("+"), "(" in span,
        max([int(g[:6]) for g in groups if len(g) < 5], default=0) > 255, len(set(span)),
        before.isalnum(), after.isalnum(), before in "\"'=:/#", after in "\"'%/", text[max(0, start - 20):start].count(" "), sum(c.isdigit() for c in text[max(0, start - 20):start] + text[end:end + 20]),
    )]


@dataclass
class Trees:
    """Gradient boosting of logistic loss with trees of two levels."""

    start: float = 0.0
    trees: list[tuple] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 60, rate: float = 0.3) -> Trees:
        """Learns ``y`` from ``x``; row ``i`` stands for ``n[i]`` equal ones."""
        cuts = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1], weights=n, method="inverted_cdf"))]
        above = np.array([x[:, f] > c for f, c in cuts], np.float32)
        mean = np.average(y, weights=n)
        self.start = float(np.log((mean + 1e-6) / (1 - mean + 1e-6)))
        logit = np.full(len(y), self.start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-logit))
            slope, bend = n * (y - p), n * p * (1 - p)

            def split(rows: np.ndarray) -> tuple[int, float, float]:
                g, h, a = slope[rows], bend[rows], above[:, rows]
                up, up_h = a @ g, a @ h
                down, down_h = g.sum() - up, h.sum() - up_h
                best = int((up ** 2 / (up_h + 1) + down ** 2 / (down_h + 1)).argmax())
                return best, float(rate * down[best] / (down_h[best] + 1)), float(rate * up[best] / (up_h[best] + 1))

            root = split(np.arange(len(y)))[0]
            sides = [split(np.flatnonzero(above[root] == side)) for side in (0, 1)]
            tree = (cuts[root], *[(cuts[s[0]], s[1], s[2]) for s in sides])
            self.trees.append(tree)
            logit += self._value(tree, x)
        return self

    @staticmethod
    def _value(tree: tuple, x: np.ndarray) -> np.ndarray:
        (f, c), *sides = tree
        low, high = (np.where(x[:, g] > d, up, down) for (g, d), down, up in sides)
        return np.where(x[:, f] > c, high, low)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        return 1 / (1 + np.exp(-self.start - sum(self._value(t, x) for t in self.trees)))


def _may_hold(text: str) -> bool:
    return "@" in text or "(at)" in text or "[at]" in text or re.search("[0-9]", text) is not None


def enough_below(sizes: list[int], wanted: int) -> float:
    """A bound below which ``wanted`` places lie, and few more, when each group's are spread evenly from 0 to its size.

    So tasks pass on little that is not chosen, however many they are.
    """
    wanted, left = 1.1 * wanted + 100, len(sizes)
    for size in sorted(sizes):
        if size * left >= wanted:
            return wanted / left
        wanted, left = wanted - size, left - 1
    return float(max(sizes))


def train(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> tuple[Trees, dict[str, float]]:
    """Trees and a threshold for each kind that has enough examples."""
    @F.arrow_udf("array<struct<kind:string,start:bigint,sure:boolean,features:array<double>>>")
    def examples(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            t = t.as_py() or ""
            sure = set(sure_spans(t)) if _may_hold(t) else ()
            out.append([{"kind": s[0], "start": s[1], "sure": s in sure, "features": features(t, *s)} for s in proposals(t)] if _may_hold(t) else [])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("sure", pa.bool_()), ("features", pa.list_(pa.float64()))])))

    spans = docs.select(F.xxhash64(key, text).alias("doc"), F.explode(examples(F.col(text))).alias("e")).select("doc", "e.*")
    kept_out = (F.pmod(F.xxhash64("doc", "kind", "start"), F.lit(4)) == 0).alias("kept_out")
    rows = spans.groupBy("features", "sure", kept_out).agg(F.count("*").alias("n")).toArrow()
    n, y, kept_out = (rows[c].to_numpy() for c in ("n", "sure", "kept_out"))
    if n.sum() < MIN_EXAMPLES or kept_out.all():
        return Trees(), {}
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    order = np.lexsort(np.column_stack([x, y, kept_out]).T)
    x, y, n, kept_out = x[order], y[order].astype(float), n[order], kept_out[order].astype(bool)
    trees, thresholds = Trees().fit(x[~kept_out], y[~kept_out], n[~kept_out]), {}
    for i, kind in enumerate(KINDS):
        sure = kept_out & (x[:, 0] == i) & (y == 1)
        if n[sure].sum() >= MIN_EXAMPLES:
            thresholds[kind] = float(np.quantile(trees.predict(x[sure]), 1 - RECALL, weights=n[sure], method="inverted_cdf"))
    return trees, thresholds


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text", spans: str = "personal_data") -> DataFrame:
    """``docs`` with the column ``spans``: kind, start, end (exclusive, in code points) and whether a strict pattern found it."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, key=key, text=text))

    @F.arrow_udf(_SPAN)
    def find(texts: pa.Array) -> pa.Array:
        trees, thresholds = model.value
        out = []
        for t in texts:
            t = t.as_py() or ""
            found = [(*s, True) for s in sure_spans(t)] if _may_hold(t) else []
            loose = [s for s in proposals(t) if s[0] in thresholds] if _may_hold(t) else []
            if loose:
                p = trees.predict(np.array([features(t, *s) for s in loose]))
                for i in np.argsort(-p, kind="stable"):
                    kind, start, end = loose[i]
                    if p[i] >= thresholds[kind] and all(end <= s[1] or s[2] <= start for s in found):
                        found.append((kind, start, end, False))
            found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            out.append([dict(zip(("kind", "start", "end", "sure"), s)) for s in found])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sure", pa.bool_())])))

    return docs.withColumn(spans, find(F.col(text)))


def redact(found: DataFrame, *, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """``found`` with every span of its text replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    whole = F.aggregate(ordered, start, lambda a, s: F.when(s["start"] < a["at"], F.struct(a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(F.struct(
        F.concat(a["done"], F.substring(F.col(text), (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit("["), s["kind"], F.lit("]")).alias("done"), s["end"].alias("at"))))
    return found.withColumn(text, F.concat(whole["done"], F.substring(F.col(text), (whole["at"] + 1).cast("int"), F.lit(2**31 - 1))))

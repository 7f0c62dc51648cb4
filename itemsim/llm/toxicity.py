"""Toxicity of texts from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words that occur in toxic ones
far more often than chance allows.  Its trie is intersected with Levenshtein
automata, and the result is made deterministic, so one table look-up per
letter tells for every word of a text whether it is a term or one edit away from
one.  Around each hit, a window of text separates quotation from abuse: a term
between quotation marks is counted apart.  A logistic regression over these
counts, fitted on the same documents, gives the score.

Words are runs of letters with A-Z lower-cased; edits are counted in UTF-8
bytes.  Training uses at most about ``TRAINING_DOCS`` labelled documents, chosen
by the hash of their ids; every document is scored over its whole text.

Defined cases: a null or empty text has no hits and the lowest score; without a
toxic document to learn from, every score is 0.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.texts import Texts, slices
from itemsim.session import checkpoint_root

TRAINING_DOCS = 20_000
#: Least log-likelihood ratio of a term; chance alone gives 30 to about one word in twenty million.
MIN_EVIDENCE = 30.0
#: Shorter terms have too many innocent neighbours.
MIN_FUZZY_BYTES = 5
WINDOW_BYTES = 60

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_QUOTES = ('"', "“", "”", "„", "«", "»")
_FEATURES = ("exact", "misspelled", "quoted")


@dataclass
class Matcher:
    """Deterministic automaton; state 0 is dead, 1 the start."""

    steps: np.ndarray
    letters: np.ndarray
    term: np.ndarray
    edits: np.ndarray

    @staticmethod
    def of(terms: dict[str, bool]) -> Matcher:
        """Accepts every term, and words one edit away from the terms whose value is true."""
        children, ends, loose = [{}], {}, set()
        for number, (term, fuzzy) in enumerate(terms.items()):
            node = 0
            for byte in term.encode():
                loose.update([node] if fuzzy else [])
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            ends[node] = number
            loose.update([node] if fuzzy else [])
        alphabet = sorted({b for c in children for b in c})

        def closed(states: dict[int, int]) -> frozenset:
            # A letter of the term may be missing in the word.
            for node, edits in [*states.items()]:
                if not edits:
                    for child in children[node].values():
                        if child in loose:
                            states.setdefault(child, 1)
            return frozenset(states.items())

        def step(states: frozenset, byte: int | None) -> frozenset:
            after: dict[int, int] = {}
            for node, edits in states:
                if byte in children[node]:
                    after[children[node][byte]] = min(edits, after.get(children[node][byte], 1))
                if not edits:
                    for other in (node, *children[node].values()):
                        if other in loose:
                            after.setdefault(other, 1)
            return closed(after)

        start = closed({0: 0})
        numbers, queue, steps = {frozenset(): 0, start: 1}, deque([start]), {0: [0] * (len(alphabet) + 1)}
        while queue:
            states = queue.popleft()
            row = []
            for byte in (None, *alphabet):
                after = step(states, byte)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                row.append(numbers[after])
            steps[numbers[states]] = row
        letters = np.zeros(256, np.int64)
        letters[alphabet] = np.arange(1, len(alphabet) + 1)
        letters[65:91] = letters[97:123]
        term, edits = np.full(len(numbers), -1), np.zeros(len(numbers), int)
        fuzzy = [*terms.values()]
        for states, number in numbers.items():
            for node, e in sorted(states, key=lambda s: -s[1]):
                if node in ends and (not e or fuzzy[ends[node]]):
                    term[number], edits[number] = ends[node], e
        return Matcher(np.array([steps[i] for i in range(len(numbers))], np.int32), letters, term, edits)

    def match(self, t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, text number, term and edits of each word that is accepted."""
        starts, ends, owner = t.runs(_LETTER[t.data])
        letters, state, left, at = self.letters[t.data], np.ones(len(starts), np.int32), np.arange(len(starts)), 0
        while len(left):
            state[left] = self.steps[state[left], letters[starts[left] + at]]
            at += 1
            left = left[(state[left] > 0) & (starts[left] + at < ends[left])]
        hit = np.flatnonzero(self.term[state] >= 0)
        return starts[hit], ends[hit], owner[hit], self.term[state[hit]], self.edits[state[hit]]


@dataclass
class Model:
    """A lexicon (term: whether misspellings count) with the regression over its hits."""

    terms: dict[str, bool]
    weights: list[float]
    intercept: float


def _quoted(t: Texts, start: int, end: int, doc: int) -> bool:
    before = t.data[max(t.bounds[doc], start - WINDOW_BYTES):start].tobytes().decode("utf-8", "ignore")
    after = t.data[end:min(t.bounds[doc + 1], end + WINDOW_BYTES)].tobytes().decode("utf-8", "ignore")
    return any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)


def _features(spark, terms: dict[str, bool]):
    """A column function: for each text the logarithms of its counts of hits."""
    shared = spark.sparkContext.broadcast(Matcher.of(terms))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(_FEATURES)))]
        for t in slices(texts):
            counts = np.zeros((len(t), len(_FEATURES)))
            for start, end, doc, _, edits in zip(*shared.value.match(t)):
                counts[doc, 2 if _quoted(t, start, end, doc) else min(edits, 1)] += 1
            parts.append(np.log1p(counts))
        flat = np.concatenate(parts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * len(_FEATURES)), pa.array(flat.ravel()))

    return features


def train(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learns the lexicon and the regression from documents with a label of 0 or 1."""
    spark = labelled.sparkSession
    checkpoint_root(spark)
    share = min(1.0, TRAINING_DOCS / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).checkpoint()
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < n:
        return Model({}, [0.0] * len(_FEATURES), float("inf") if toxic else float("-inf"))
    words = F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-@\[-`{-\x7F]+")
    counts = (sample.select("label", F.explode(F.array_distinct(words)).alias("word")).where("word != ''")
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).checkpoint())
    rate, clean = toxic / n, F.col("n") - F.col("toxic")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * rate)) + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - rate)))).otherwise(0.0))
    lexicon = counts.where(F.col("toxic") > 0.8 * F.col("n")).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
    terms = {r["word"]: len(r["word"].encode()) >= MIN_FUZZY_BYTES for r in lexicon.orderBy(F.desc("evidence"), "word").collect()}

    # Misspellings count only for terms whose neighbours in the training texts aren't innocent words.
    shared = spark.sparkContext.broadcast(Matcher.of(terms))

    @F.arrow_udf("int")
    def neighbour(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, int)]
        for t in slices(texts):
            own = np.full(len(t), -1)
            _, _, doc, term, edits = shared.value.match(t)
            own[doc[edits > 0]] = term[edits > 0]
            found.append(own)
        return pa.array(np.concatenate(found).astype(np.int32))

    near = counts.withColumn("term", neighbour("word")).where("term >= 0").groupBy("term").agg((F.sum("toxic") / F.sum("n")).alias("rate"))
    innocent = {r["term"] for r in near.where("rate < 0.5").collect()}
    terms = {term: fuzzy and i not in innocent for i, (term, fuzzy) in enumerate(terms.items())}

    rows = sample.select("label", array_to_vector(_features(spark, terms)("text")).alias("features"))
    fit = LogisticRegression(regParam=1e-3, standardization=False, maxIter=50).fit(rows.checkpoint())
    return Model(terms, [float(w) for w in fit.coefficients], float(fit.intercept))


def score(docs: DataFrame, model: Model, *, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; higher means more likely toxic."""
    hits = _features(docs.sparkSession, model.terms)(F.col(text))
    scored = docs.withColumn("score", hits)
    logit = sum((F.col("score")[i] * w for i, w in enumerate(model.weights)), F.lit(model.intercept))
    return scored.withColumn("score", 1 / (1 + F.exp(-logit)))

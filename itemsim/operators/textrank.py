"""TextRank keyword scores over per-document word graphs.

A document is one row throughout: its word list goes in, and its scored words or
weighted links come out.  Inside a task many documents are worked on together, as
one large graph of separate parts in NumPy arrays, at most ``TOKENS_AT_ONCE`` words at a time.
Only what the weights need to know about words is joined to the documents first.

Two different words are linked, in both directions, when some occurrences are at most
``window - 1`` places apart in a sentence; so are every two different title words.  The weight of
``src -> dst`` is normalised over the distinct neighbours of ``src``.  Available weightings:

- ``u`` uniform: ``1 / degree(src)``
- ``p`` position: ``pos(dst) / sum(pos(N(src)))``, ``pos`` = ``title_weight`` for title words, else 1
- ``i`` IDF: ``idf(dst) / sum(idf(N(src)))`` (0 when the sum is 0; IDF 1 for unknown words)
- ``s`` similarity: ``dot(v_src, v_dst) / degree(src)`` (0 when a vector is missing)

and any positive blend of them (coefficients scaled to sum to 1).

Scores start at 1.0 and every round sets
``s'(v) = (1 - d) / n + d * sum(s(u) * w(u -> v))`` for all nodes at once,
stopping when the document's largest change is ``<= tol`` or after ``max_iter`` rounds.
Scores are never normalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from itemsim.operators.neighbors import rank_key

DAMPING = 0.85
MAX_ITER = 20
TOLERANCE = 1e-4
TOP_N = 4
TITLE_WEIGHT = 10.0
SCORE_DIGITS = 6
TOKENS_AT_ONCE = 50_000


def normalise_mix(mix: Mapping[str, float]) -> dict[str, float]:
    """Drops coefficients ``<= 0`` and scales the rest to sum to 1."""
    unknown = set(mix) - {"u", "p", "i", "s"}
    if unknown:
        raise ValueError(f"unknown weightings {sorted(unknown)}; use u, p, i, s")
    kept = {k: float(v) for k, v in mix.items() if v and v > 0}
    if not kept:
        raise ValueError("the mix needs at least one positive coefficient")
    total = sum(kept.values())
    return {k: v / total for k, v in kept.items()}


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


@dataclass
class Graphs:
    """The word graphs of some documents.  Nodes lie in the order of documents, links in that of their source."""

    words: pa.Array
    sizes: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    titled: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, tokens: pa.Array, title: pa.Array | None, window: int) -> Graphs:
        """``words`` lists each document's different words, ``tokens`` its words in order, in sentences or not."""
        sizes = _lengths(words)
        docs = np.arange(len(words))
        place = np.repeat(docs, _lengths(tokens))
        sentence = place
        values = tokens.flatten()
        if pa.types.is_list(values.type):
            sentence = np.repeat(np.arange(len(values)), _lengths(values))
            place, values = place[sentence], values.flatten()
        names = [words.flatten(), values] + ([title.flatten()] if title is not None else [])
        of_title = np.repeat(docs, _lengths(title)) if title is not None else docs[:0]
        coded = pa.concat_arrays([n for n in names if len(n)] or [pa.array([], pa.string())]).dictionary_encode()
        keys = np.concatenate([np.repeat(docs, sizes), place, of_title]) * len(coded.dictionary) + coded.indices.to_numpy()
        own, rest = np.split(keys, [sizes.sum()])
        order = np.argsort(own)
        nodes, heads = np.split(order[np.searchsorted(own, rest, sorter=order)], [len(values)])
        pairs = []
        for step in range(1, window):
            same = sentence[step:] == sentence[:-step]
            pairs.append((nodes[:-step][same], nodes[step:][same]))
        heads = np.unique(heads)
        if len(heads):
            # Every two title words of a document: each one is repeated for all of its document's.
            many = np.bincount(np.repeat(docs, sizes)[heads], minlength=len(docs))
            begin, each = (np.repeat(x, many) for x in (np.cumsum(many) - many, many))
            offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            pairs.append((np.repeat(heads, each), heads[np.repeat(begin, each) + offset]))
        a, b = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
        n = max(len(own), 1)
        links = np.unique(np.concatenate([a * n + b, b * n + a])[np.tile(a != b, 2)])
        titled = np.zeros(len(own), bool)
        titled[heads] = True
        return cls(names[0], sizes, links // n, links % n, titled)

    def _share(self, value: np.ndarray) -> np.ndarray:
        """Each link's part in the sum of ``value`` over the links of its source; 0 when that sum is 0."""
        total = np.bincount(self.src, value, len(self.titled))[self.src]
        return np.divide(value, total, out=np.zeros(len(value)), where=total != 0)

    def weights(self, mix: Mapping[str, float], title_weight: float, idf: np.ndarray | None, vectors: pa.Array | None) -> np.ndarray:
        """The blend ``mix`` for every link; ``idf`` and ``vectors`` belong to the nodes."""
        whole = np.zeros(len(self.src))
        for name, part in mix.items():
            if name == "u":
                weight = self._share(np.ones(len(self.src)))
            elif name == "p":
                weight = self._share(np.where(self.titled, title_weight, 1.0)[self.dst])
            elif name == "i":
                weight = self._share(idf[self.dst])
            else:
                weight = self._products(vectors) * self._share(np.ones(len(self.src)))
            whole += part * weight
        return whole

    def _products(self, vectors: pa.Array) -> np.ndarray:
        """Inner product of the vectors of each link's words; 0 if one is missing or their lengths differ."""
        sizes = _lengths(vectors)
        table = np.zeros((len(sizes), sizes.max(initial=0)))
        table[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
        out = np.empty(len(self.src))
        for at in range(0, len(out), 1 << 16):
            part = slice(at, at + (1 << 16))
            out[part] = np.einsum("ij,ij->i", table[self.src[part]], table[self.dst[part]])
        return np.where(sizes[self.src] == sizes[self.dst], out, 0.0)

    def scores(self, weights: np.ndarray, damping: float, max_iter: int, tol: float) -> np.ndarray:
        """The score of every node; a document is left as it is once its own largest change is within ``tol``."""
        doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        base = (1.0 - damping) / self.sizes[doc]
        score, active = np.ones(len(doc)), self.sizes > 0
        for _ in range(max_iter):
            following = base + damping * np.bincount(self.dst, score[self.src] * weights, len(doc))
            change = np.zeros(len(self.sizes))
            np.maximum.at(change, doc, np.abs(following - score))
            score = np.where(active[doc], following, score)
            active &= ~(change <= tol)
            if not active.any():
                break
        return score

    def best(self, score: np.ndarray, top_n: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Nodes by document, rounded score and word, and their rank; only the ``top_n`` of each document."""
        coded = self.words.dictionary_encode()
        place = np.empty(len(coded.dictionary), np.int64)
        place[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(place))
        doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        # The same key as rank_key().
        key = np.sign(score) * np.floor(np.abs(score) * float(10 ** SCORE_DIGITS) + 0.5)
        order = np.lexsort((place[coded.indices.to_numpy()], -key, doc))
        rank = np.arange(len(doc)) - (np.cumsum(self.sizes) - self.sizes)[doc] + 1
        kept = rank <= (top_n or len(doc))
        return order[kept], rank[kept]


def _known_words(docs: DataFrame, mix: Mapping[str, float], idf: DataFrame | None, vectors: DataFrame | None) -> DataFrame:
    """Adds ``idf`` and ``vectors``, in the order of ``words``, as far as ``mix`` needs them."""
    facts = {}
    if "i" in mix and idf is not None:
        facts["idf"] = idf.select("word", F.col("idf").alias("fact"))
    if "s" in mix:
        if vectors is None:
            raise ValueError("similarity weights need word vectors")
        facts["vectors"] = vectors.select("word", F.col("vector").alias("fact"))
    if not facts:
        return docs
    words = docs.select("doc", F.posexplode("words").alias("place", "word"))
    for name, table in facts.items():
        words = words.join(table.withColumnRenamed("fact", name), "word", "left")
    listed = F.array_sort(F.collect_list(F.struct("place", *facts)))
    known = words.groupBy("doc").agg(listed.alias("facts")).select("doc", *[F.col(f"facts.{name}").alias(name) for name in facts])
    return docs.join(known, "doc", "left")


def _per_document(docs: DataFrame, mix: Mapping[str, float], idf: DataFrame | None, vectors: DataFrame | None, title_weight: float,
                  window: int, tokens: str, title: str | None, answer: Callable[[Graphs, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """``docs`` with ``answer``: what ``answer(graphs, weights)`` says about each document."""
    if window < 2:
        raise ValueError("window must be >= 2")
    mix = normalise_mix(mix)
    if "p" in mix and title is None:
        raise ValueError("position weights need titles")
    nested = isinstance(docs.schema[tokens].dataType.elementType, ArrayType)
    words: Column = F.flatten(tokens) if nested else F.col(tokens)
    docs = docs.withColumn("words", F.array_distinct(F.concat(words, title) if title else words))
    docs = _known_words(docs, mix, idf, vectors)
    used = ["words", tokens, *([title] if title else []), *[c for c in ("idf", "vectors") if c in docs.columns]]

    def work(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        """Answers leave the task part by part, so it never holds those of a whole batch."""
        for columns in batches:
            ends, at = np.cumsum(_lengths(columns[0]) + _lengths(columns[1])), 0
            while at < len(ends):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOKENS_AT_ONCE, "right")))
                part = dict(zip(used, (c.slice(at, to - at) for c in columns)))
                graphs = Graphs.of(part["words"], part[tokens], part.get(title), window)
                known = pc.fill_null(part["idf"].flatten(), 1.0).to_numpy(zero_copy_only=False) if "idf" in part else np.ones(len(graphs.words))
                yield answer(graphs, graphs.weights(mix, title_weight, known, part["vectors"].flatten() if "vectors" in part else None))
                at = to

    return docs.withColumn("answer", F.arrow_udf(work, kind)(*used))


def _listed(counts: np.ndarray, **fields) -> pa.Array:
    arrays = [pa.array(v) if isinstance(v, np.ndarray) else v for v in fields.values()]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.StructArray.from_arrays(arrays, list(fields)))


def weighted_edges(docs: DataFrame, mix: Mapping[str, float], idf: DataFrame | None = None, vectors: DataFrame | None = None,
                   title_weight: float = TITLE_WEIGHT, window: int = 5, tokens: str = "nouns", title: str | None = None) -> DataFrame:
    """The links of every document: ``(doc, src, dst, weight)``, each direction once."""
    def links(graphs: Graphs, weights: np.ndarray) -> pa.Array:
        doc = np.repeat(np.arange(len(graphs.sizes)), graphs.sizes)
        return _listed(np.bincount(doc[graphs.src], minlength=len(graphs.sizes)), src=graphs.words.take(pa.array(graphs.src)),
                       dst=graphs.words.take(pa.array(graphs.dst)), weight=weights)

    found = _per_document(docs, mix, idf, vectors, title_weight, window, tokens, title, links, "array<struct<src:string,dst:string,weight:double>>")
    return found.select("doc", F.explode("answer").alias("e")).select("doc", "e.*")


def textrank(docs: DataFrame, mix: Mapping[str, float], idf: DataFrame | None = None, vectors: DataFrame | None = None,
             title_weight: float = TITLE_WEIGHT, damping: float = DAMPING, max_iter: int = MAX_ITER, tol: float = TOLERANCE,
             top_n: int | None = None, carry: Sequence[str] = (), window: int = 5, tokens: str = "nouns", title: str | None = None) -> DataFrame:
    """Scored words of every document, isolated ones included: ``(doc, carry..., word, score, rank)``.

    With ``top_n`` only the best ``top_n`` of each document, by score rounded to 6 places, then by word.
    """
    def ranked(graphs: Graphs, weights: np.ndarray) -> pa.Array:
        score = graphs.scores(weights, damping, max_iter, tol)
        nodes, rank = graphs.best(score, top_n)
        counts = np.minimum(graphs.sizes, top_n or len(score))
        return _listed(counts, word=graphs.words.take(pa.array(nodes)), score=score[nodes], rank=rank.astype(np.int32))

    found = _per_document(docs, mix, idf, vectors, title_weight, window, tokens, title, ranked, "array<struct<word:string,score:double,rank:int>>")
    return found.select("doc", *carry, F.explode("answer").alias("w")).select("doc", *carry, "w.*")


def top_keywords(scores: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Best ``top_n`` words per document by score rounded to 6 places, ties by word:
    ``(doc, rank, word, score)``."""
    w = Window.partitionBy("doc").orderBy(rank_key(F.col("score")).desc(), F.col("word").asc())
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(top_n))
            .select("doc", F.col("rank").cast("int").alias("rank"), "word", "score"))

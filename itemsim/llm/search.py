"""Ranked search for words in a large set of documents.

``build_index`` reads the documents once.  It writes blocks of documents with a signature each: a
Bloom filter of the document's terms, and of those that occur at least 2, 4 and 8 times.  Signatures
lie in slices, so that one row of a block tells for one bit which of its documents have it.

``search`` combines the slices of each query's terms into the set of documents that may
hold them, adds the terms' weights, and so gets a score that no document can exceed.  The
documents with the highest bounds are scored exactly.  All others whose bound reaches the
k-th best of these scores are scored as well, so the result is exact.

The score is BM25 in whole numbers: see ``Queries.values`` and ``search``.  Terms are runs of
letters, digits and characters beyond ASCII; only A-Z are lower-cased.  They are compared by 64-bit
hashes.

Defined cases: documents and queries without a term find nothing.  Repeated rows are
ranked one by one.  Documents share their id's fate: one that is scored has all rows of its id scored.
Null ids are ids.  Very large documents fill their signature, which costs time, not results.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsim.llm.texts import Texts, mix, slices
from itemsim.session import checkpoint_root

_INSIDE = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])

#: How often a term has to occur for the filters of a signature.
LEVELS = (1, 2, 4, 8)
#: Bits that a term sets; bits of a filter for each entry (up to twice as many); and the most bits in all.
HASHES, BITS_PER_ENTRY, MAX_BITS = 3, 8, 1 << 21
BLOCK_DOCUMENTS, BLOCK_ENTRIES = 4096, 2_000_000
#: Different terms of the queries that are searched at once.
ROUND_TERMS = 10_000


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each different term of each text, by text and hash."""
    starts, ends, owner = texts.runs(_INSIDE[texts.data])
    codes = texts.codes(starts, ends, lower=True)
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[:len(codes)])
    return owner[new], codes[new], np.diff(np.append(new, len(codes)))


def _bits(codes: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    """The places of terms in a filter of ``bits`` bits, a power of two."""
    spread = mix(codes + np.uint64(level))
    return [((spread >> np.uint64(21 * i)) & np.uint64(bits - 1)).astype(np.int64) for i in range(HASHES)]


def _signed(keys: list, owner: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """Blocks of documents whose filters have the same size; the first also says how many documents hold each term."""
    sizes = np.bincount(owner, counts, len(keys)).astype(np.int64)
    most = np.zeros(len(keys), np.int64)
    np.maximum.at(most, owner, counts)
    entries = sum(np.bincount(owner[counts >= n], minlength=len(keys)) for n in LEVELS)
    width = np.minimum(BITS_PER_ENTRY << np.ceil(np.log2(np.maximum(entries, 1))).astype(np.int64), MAX_BITS)
    different, holders = np.unique(codes, return_counts=True)
    for bits in np.unique(width[entries > 0]).tolist():
        own = np.flatnonzero((width == bits) & (entries > 0))
        place = np.full(len(keys), -1)
        place[own] = np.arange(len(own))
        held = np.zeros((bits, len(own)), bool)
        for level in LEVELS:
            there = (place[owner] >= 0) & (counts >= level)
            for at in _bits(codes[there], level, bits):
                held[at, place[owner[there]]] = True
        yield {"keys": [keys[i] for i in own], "sizes": sizes[own], "most": most[own], "slices": np.packbits(held, axis=1).tobytes(),
               "terms": different.view(np.int64), "holders": holders}
        different, holders = different[:0], holders[:0]


def build_index(docs: DataFrame, path: str, *, key: str = "doc_id", text: str = "text") -> None:
    """Writes the blocks of ``docs`` to the folder ``path``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, schema = [], [], None

        def done() -> pa.RecordBatch:
            whole = [np.concatenate([p[i] for p in parts]) for i in range(3)]
            return pa.RecordBatch.from_pylist(list(_signed(keys, *whole)), schema)

        for batch in batches:
            longs = pa.list_(pa.int64())
            schema = pa.schema([("keys", pa.list_(batch["key"].type)), ("sizes", longs), ("most", longs), ("slices", pa.binary()), ("terms", longs), ("holders", longs)])
            ids, at = batch["key"].to_pylist(), 0
            for t in slices(batch["text"]):
                owner, codes, counts = terms(t)
                parts.append((owner + len(keys), codes, counts))
                keys += ids[at:at + len(t)]
                at += len(t)
                if len(keys) >= BLOCK_DOCUMENTS or sum(len(p[0]) for p in parts) >= BLOCK_ENTRIES:
                    yield done()
                    keys, parts = [], []
        if keys:
            yield done()

    kind = docs.schema[key].dataType.simpleString()
    table = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    table.mapInArrow(blocks, f"keys array<{kind}>, sizes array<bigint>, most array<bigint>, slices binary, terms array<bigint>, holders array<bigint>").write.parquet(path)


@dataclass
class Queries:
    """Some queries over one list of different terms, and what the documents say about these terms."""

    ids: list
    terms: np.ndarray
    uses: list[tuple[np.ndarray, np.ndarray]]
    n_docs: int = 0
    n_terms: int = 0

    def weigh(self, holders: dict[int, int]) -> None:
        """Multiplies the uses of terms by their weight: the fewer documents hold a term, the higher."""
        weights = np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(self.terms))], np.int64)
        self.uses = [(t, n * weights[t]) for t, n in self.uses]

    def values(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of weight if it occurs so often in documents of so many terms."""
        spread = 100 - 75 + 75 * sizes * self.n_docs // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * spread)

    def bounds(self, block: dict) -> np.ndarray:
        """For each query and document of a block a number that the document's score does not exceed."""
        sizes, most = np.array(block["sizes"]), np.array(block["most"])
        held = np.frombuffer(block["slices"], np.uint8).reshape(-1, (len(sizes) + 7) // 8)
        out, below = np.zeros((len(self.uses), len(sizes))), 0
        for level, following in zip(LEVELS, (*LEVELS[1:], None)):
            maybe = functools.reduce(np.bitwise_and, (held[at] for at in _bits(self.terms, level, len(held))))
            maybe = np.unpackbits(maybe, axis=1, count=len(sizes))
            value = self.values(most if following is None else np.minimum(most, following - 1), sizes)
            for i, (t, weights) in enumerate(self.uses):
                out[i] += (weights.astype(float) @ maybe[t]) * (value - below)
            below = value
        return out

    def scores(self, codes: np.ndarray, counts: np.ndarray, numbers: list[int]) -> list[int]:
        """Exact scores of one document for some queries."""
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        known = self.terms[at] == codes
        value = np.zeros(len(self.terms), np.int64)
        value[at[known]] = self.values(counts[known], counts.sum())
        return [int(self.uses[i][1] @ value[self.uses[i][0]]) for i in numbers]


def _rounds(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries with a term, as many at a time as ``ROUND_TERMS`` allows."""
    ids, found, size = [], [], 0

    def together() -> Queries:
        every = np.unique(np.concatenate([c for c, _ in found]))
        return Queries(ids, every, [(np.searchsorted(every, c), n) for c, n in found])

    for row in queries.select(key, text).toLocalIterator():
        _, codes, counts = next(map(terms, slices(pa.array([row[1]], pa.string()))))
        if len(codes):
            ids.append(row[0])
            found.append((codes, counts))
            size += len(codes)
        if size >= ROUND_TERMS:
            yield together()
            ids, found, size = [], [], 0
    if ids:
        yield together()


def _count(index: DataFrame, queries: Queries) -> None:
    """Adds to ``queries`` how many documents and terms there are, and the weight of its terms."""
    sums = index.select(F.sum(F.size("sizes")), F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    queries.n_docs, queries.n_terms = sums[0] or 0, sums[1] or 0
    wanted = queries.terms.view(np.int64)
    order = np.argsort(wanted)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, holders = (batch[c].flatten().to_numpy() for c in ("terms", "holders"))
            at = np.minimum(np.searchsorted(wanted, codes, sorter=order), len(wanted) - 1)
            same = wanted[order[at]] == codes
            yield pa.RecordBatch.from_arrays([pa.array(order[at[same]]), pa.array(holders[same])], ["term", "holders"])

    found = index.select("terms", "holders").mapInArrow(known, "term bigint, holders bigint").groupBy("term").agg(F.sum("holders").alias("n"))
    queries.weigh({r["term"]: r["n"] for r in found.collect()})


def _blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one at a time, for they are large."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _likeliest(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """For each query the ``k`` documents with the highest bounds: ``number`` (the query's) and ``key``."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        rows = np.arange(len(q.uses))[:, None]
        tops, keys, kind = np.zeros((len(q.uses), k)), np.full((len(q.uses), k), None, object), None
        for batch in batches:
            kind = batch["keys"].type.value_type
            for block in _blocks(batch):
                every = np.concatenate([tops, q.bounds(block)], axis=1)
                pick = np.argpartition(-every, k - 1, axis=1)[:, :k]
                own = np.empty(len(block["keys"]), object)
                own[:] = block["keys"]
                keys = np.where(pick < k, keys[rows, np.minimum(pick, k - 1)], own[np.maximum(pick - k, 0)])
                tops = every[rows, pick]
        if kind is not None:
            number, at = np.nonzero(tops)
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(keys[number, at].tolist(), kind), pa.array(tops[number, at])], ["number", "key", "bound"])

    key = index.schema["keys"].dataType.elementType.simpleString()
    found = index.drop("terms", "holders").mapInArrow(best, f"number bigint, key {key}, bound double")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("bound"), "key"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("number", "key")


def _possible(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """Every query and document whose bound reaches ``least`` of the query."""
    shared = index.sparkSession.sparkContext.broadcast((queries, np.maximum(least, 1)[:, None]))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, low = shared.value
        for batch in batches:
            for block in _blocks(batch):
                number, at = np.nonzero(q.bounds(block) >= low)
                keys = pa.array(block["keys"], batch["keys"].type.value_type)
                yield pa.RecordBatch.from_arrays([pa.array(number), keys.take(pa.array(at))], ["number", "key"])

    key = index.schema["keys"].dataType.elementType.simpleString()
    return index.drop("terms", "holders").mapInArrow(reach, f"number bigint, key {key}")


def _scored(docs: DataFrame, pairs: DataFrame, queries: Queries, path: str) -> DataFrame:
    """Exact scores of the documents in ``pairs``: ``number``, ``key`` and ``score``, above 0."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    kind = pa.list_(pa.struct([("number", pa.int64()), ("score", pa.int64())]))

    def score(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out, numbers = [], numbers.to_pylist()
        for t in slices(texts):
            owner, codes, counts = terms(t)
            bounds = np.searchsorted(owner, np.arange(len(t) + 1))
            for low, high in zip(bounds, bounds[1:]):
                own = numbers[len(out)]
                out.append([{"number": n, "score": s} for n, s in zip(own, shared.value.scores(codes[low:high], counts[low:high], own)) if s > 0] if high > low else [])
        return pa.array(out, kind)

    # As a table its size is known, so that it is only broadcast if it is small.
    pairs.groupBy("key").agg(F.collect_set("number").alias("numbers")).write.parquet(path)
    wanted = docs.sparkSession.read.parquet(path).withColumnRenamed("key", "wanted")
    chosen = docs.join(wanted, F.col("key").eqNullSafe(F.col("wanted")))
    scored = F.arrow_udf(score, "array<struct<number:bigint,score:bigint>>")("text", "numbers")
    return chosen.select("key", F.explode(scored).alias("s")).select("s.number", "key", "s.score")


def search(spark: SparkSession, index: str, docs: DataFrame, queries: DataFrame, k: int = 10, *, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, the document's id and ``score``.

    ``docs`` are the documents of ``build_index``.  Equal scores are ranked by document id.
    """
    blocks = spark.read.parquet(index)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    item, doc = (t.schema[c].dataType.simpleString() for t, c in ((queries, query_key), (docs, key)))
    result = spark.createDataFrame([], f"{query_key} {item}, rank int, {key} {doc}, score bigint")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("key")))
    work = f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}"
    for i, q in enumerate(_rounds(queries, query_key, query_text)):
        _count(blocks, q)
        if not q.n_docs:
            continue
        first = _scored(texts, _likeliest(blocks, q, k), q, f"{work}/{i}/first").withColumn("rank", place)
        least = np.zeros(len(q.ids), np.int64)
        for r in first.where(F.col("rank") == k).collect():
            least[r["number"]] = r["score"]
        found = _scored(texts, _possible(blocks, q, least), q, f"{work}/{i}/possible").withColumn("rank", place).where(F.col("rank") <= k)
        ids = spark.createDataFrame(list(enumerate(q.ids)), f"number bigint, {query_key} {item}")
        result = result.unionByName(found.join(ids, "number").select(query_key, F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score"))
    return result

"""Near duplicates among embeddings: an exact join of all vectors at or above a cosine.

In many dimensions no bound on distances keeps vectors apart, so every two vectors are
compared.  Equal vectors are compared once.  The others are packed into large blocks, one
file each, and every task reads two of these blocks.  So the disk holds each vector a fixed number of
times, however many there are.  Single precision tells which rows and columns of a part of
a block pair matter; these are compared in double precision.

Links are counted where they are found, and only a spanning forest of them leaves a task.

Defined cases: vectors that are null, all zero, or hold null or non-finite
components link with nothing; so do vectors of different lengths with each
other; rows with equal ids count separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from itemsim.llm.graphs import components
from itemsim.session import checkpoint_root

#: A block holds about this many vectors, fewer if that gives less than ``MIN_BLOCKS``.
BLOCK_ROWS = 16_384
MIN_BLOCKS = 16
#: Rows and columns that are multiplied at once.
TILE = (1024, 4096)


def _unit(vectors: np.ndarray) -> np.ndarray:
    m = vectors.astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins each row's and column's code to the smallest one that it reaches through ``linked``."""
    r, c = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked, a, b = linked[np.ix_(r, c)], rows[r].copy(), columns[c].copy()
    most = np.iinfo(np.int64).max
    while len(r):
        new_b = np.minimum(b, np.where(linked, a[:, None], most).min(0))
        new_a = np.minimum(a, np.where(linked, new_b[None, :], most).min(1))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    return np.concatenate([rows[r], columns[c]]), np.concatenate([a, b])


def near_duplicates(table: DataFrame, *, key: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.9) -> DataFrame:
    """``key``, ``n_links`` (other vectors linked directly), ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest key reachable by links; its row is kept.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(v, lambda x: x != 0), F.lit(False))
    # -0.0 equals 0.0, so it gets the same code.
    code = F.xxhash64(F.transform(v, lambda x: x + F.lit(0.0)))
    stored = F.col(vector) if isinstance(table.schema[vector].dataType.elementType, FloatType) else v
    rows = table.select(F.col(key).alias("id"), F.when(usable, code).alias("code"), F.when(usable, stored).alias("vector"))
    known = rows.where("code is not null").groupBy("code")
    links = _links(known.agg(F.count("*").alias("n"), F.min("vector").alias("vector")), table.count(), min_cosine).checkpoint()
    classes = known.agg(F.count("*").alias("n"), F.min("id").alias("id"))
    counted = links.where("n is not null").groupBy(F.col("u").alias("of")).agg(F.sum("n").alias("n_links"))
    reached = components(links.where("v is not null").select("u", "v"))
    merged = (classes.join(counted, F.col("code") == F.col("of"), "left").join(reached, F.col("code") == F.col("node"), "left")
              .select("code", "id", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "code").alias("component")))
    least = merged.groupBy("component").agg(F.min("id").alias("component_id"))
    merged = merged.join(least, "component").select(F.col("code").alias("class"), "n_links", "component_id")
    out = rows.select("id", "code").join(merged, F.col("code") == F.col("class"), "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _blocks(classes: DataFrame, rows: int) -> DataFrame:
    """``classes`` in blocks, one for each task and length of vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        every = pa.Table.from_batches(batches)
        sizes = pc.list_value_length(every["vector"])
        for size in pc.unique(sizes).to_pylist():
            some = every.filter(pc.equal(sizes, size)).combine_chunks()
            vectors = np.concatenate([c.flatten().to_numpy() for c in some["vector"].chunks])
            yield pa.RecordBatch.from_pydict({"block": pa.array([TaskContext.get().partitionId()], pa.int32()), "size": pa.array([size], pa.int32()),
                                              "codes": [some["code"].to_numpy().tobytes()], "counts": [some["n"].to_numpy().tobytes()], "vectors": [vectors.tobytes()]})

    blocks = math.ceil(max(rows / BLOCK_ROWS, min(MIN_BLOCKS, rows / 1024), 1))
    return classes.coalesce(blocks).mapInArrow(pack, "block int, size int, codes binary, counts binary, vectors binary").checkpoint()


def _links(classes: DataFrame, rows: int, min_cosine: float) -> DataFrame:
    """Rows ``(u, null, n)``: class ``u`` links with ``n`` vectors of other classes; and ``(u, v, null)``: they are connected."""
    kind = np.float32 if isinstance(classes.schema["vector"].dataType.elementType, FloatType) else np.float64
    blocks = _blocks(classes, rows)
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # Without a shuffle: each task reads its two blocks from the checkpoint.
    pairs = blocks.hint("shuffle_replicate_nl").join(others, (F.col("size") == F.col("other_size")) & (F.col("block") <= F.col("other_block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch[name][i] for name in batch.schema.names}
                sides = [(np.frombuffer(pair[p + "codes"].as_buffer(), np.int64), np.frombuffer(pair[p + "counts"].as_buffer(), np.int64),
                          np.frombuffer(pair[p + "vectors"].as_buffer(), kind).reshape(-1, pair["size"].as_py())) for p in ("", "other_")]
                yield from _compared(*sides, pair["block"] == pair["other_block"], min_cosine)

    return pairs.mapInArrow(compare, "u bigint, v bigint, n bigint")


def _compared(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], same: bool, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """The links between two blocks, each given by codes, counts and vectors."""
    (a, a_counts, a_vectors), (b, b_counts, b_vectors) = left, right
    a_links, b_links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    # What each column is connected to so far, so that a large group is not told again by every tile.
    reached = b.copy()
    near = min_cosine - 2.0**-22 * (a_vectors.shape[1] + 8)
    singles = _unit(b_vectors).astype(np.float32)
    for top in range(0, len(a), TILE[0]):
        some = _unit(a_vectors[top:top + TILE[0]])
        single = some.astype(np.float32)
        for begin in range(0, len(b), TILE[1]):
            cosines = single @ singles[begin:begin + TILE[1]].T
            if cosines.max() < near:
                continue
            close = cosines >= near
            r, c = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0)) + begin
            linked = (some[r] @ _unit(b_vectors[c]).T >= min_cosine) & (a[top + r][:, None] != b[c])
            a_links[top + r] += (linked @ b_counts[c].astype(np.float64)).astype(np.int64)
            b_links[c] += (a_counts[top + r].astype(np.float64) @ linked).astype(np.int64)
            u, v = forest(linked, a[top + r], reached[c])
            c = c[linked.any(0)]
            reached[c] = v[len(v) - len(c):]
            u, v = np.unique(np.stack([u, v])[:, u != v], axis=1)
            if len(u):
                yield _rows(u, v, None)
    for codes, links in ((a, a_links), (b, b_links))[:1 if same else 2]:
        yield _rows(codes[links > 0], None, links[links > 0])


def _rows(u: np.ndarray, v: np.ndarray | None, n: np.ndarray | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.nulls(len(u), pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (u, v, n)], ["u", "v", "n"])

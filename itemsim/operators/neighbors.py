"""Exact cosine neighbour search.

Scoring every pair is quadratic, so the work is spread as a blocked matrix
product: within each group (segment, category, ... or the whole table) the
queries and the candidates are hashed into blocks sized from the group's row
count, every query block is paired with every candidate block of its group
through an equi-join on ``(group, query block, candidate block)``, and each
block pair is scored by one NumPy matrix product inside ``cogroup``'s
Arrow-batched pandas function.  That function keeps only a local top ``k`` per
query under the final ordering, and a ranking window finishes the job.  Nothing
is collected to the driver, no cross join is planned, and a group holding a
large share of the items is split into many block pairs instead of one task.

Ordering: cosine rounded half away from zero to 6 places, descending, then
neighbour label ascending, then neighbour key ascending.  The exact cosine is
what is returned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemsim.functions.vectors import has_only_finite

DEFAULT_DIM = 32
MAX_BLOCK_ROWS = 4096
MIN_BLOCK_ROWS = 256
QUERY_CHUNK_ROWS = 128
SCORE_DIGITS = 6


def rank_key(score: Column, digits: int = SCORE_DIGITS) -> Column:
    """Score rounded half away from zero to ``digits`` places, as an integer ranking key.

    ``sign(x) * floor(|x| * 10^digits + 0.5)``; the NumPy kernel computes the
    same value with the same double operations, so both sides rank identically.
    """
    scale = float(10 ** digits)
    return (F.signum(score) * F.floor(F.abs(score) * F.lit(scale) + F.lit(0.5))).cast("long")


def usable_vectors(vectors: DataFrame, key: str = "pak_id", vector: str = "vector",
                   dim: int | None = DEFAULT_DIM) -> DataFrame:
    """One row per key whose valid vectors are all equal: ``(key, vector)``.

    Valid means not NULL, of length ``dim`` (when given) and with only finite
    elements.  Exactly repeated rows count once; a key with two different valid
    vectors is dropped as conflicting.  One aggregation with map-side combining.
    """
    v = F.col(vector)
    ok = v.isNotNull() & has_only_finite(v)
    if dim is not None:
        ok = ok & (F.size(v) == int(dim))
    g = vectors.where(ok).groupBy(key).agg(F.min(vector).alias("_lo"), F.max(vector).alias("_hi"))
    return g.where(F.col("_lo") == F.col("_hi")).select(key, F.col("_lo").alias(vector))


def _blocks_per_group(n: Column, parallelism: int, max_rows: int, min_rows: int) -> Column:
    target = max(1, math.ceil(math.sqrt(parallelism)))
    need = F.ceil(n / F.lit(max_rows))
    spread = F.least(F.ceil(n / F.lit(min_rows)), F.lit(target))
    return F.greatest(need, spread, F.lit(1)).cast("int")


def _kernel(k: int | None, n_by: int, exclude_same_label: bool, digits: int):
    """Builds the pandas function that scores one (query block, candidate block) pair."""

    def score_block(key, q, c):
        import numpy as np
        import pandas as pd

        cols = ["_key", "_nkey", "_nlabel", "score", "_rkey"]
        by_vals = list(key[:n_by])
        if len(q) == 0 or len(c) == 0:
            return pd.DataFrame({**{f"_by{i}": [] for i in range(n_by)},
                                 **{c_: [] for c_ in cols}})
        qv = np.stack([np.asarray(x, dtype=np.float64) for x in q["_vec"]])
        cv = np.stack([np.asarray(x, dtype=np.float64) for x in c["_vec"]])
        qn = np.sqrt((qv * qv).sum(axis=1))
        cn = np.sqrt((cv * cv).sum(axis=1))
        qsel, csel = qn > 0, cn > 0
        qv, qn, cv, cn = qv[qsel], qn[qsel], cv[csel], cn[csel]
        qkey = q["_key"].to_numpy(dtype=object)[qsel]
        qlab = q["_label"].to_numpy(dtype=object)[qsel]
        ckey = c["_key"].to_numpy(dtype=object)[csel]
        clab = c["_label"].to_numpy(dtype=object)[csel]
        nq, nc = len(qkey), len(ckey)
        if nq == 0 or nc == 0:
            return pd.DataFrame({**{f"_by{i}": [] for i in range(n_by)},
                                 **{c_: [] for c_ in cols}})
        # Integer codes so that equality tests are vectorised.
        key_codes, _ = pd.factorize(np.concatenate([qkey, ckey]))
        qk_code, ck_code = key_codes[:nq], key_codes[nq:]
        lab_codes, _ = pd.factorize(np.concatenate([qlab, clab]))
        ql_code, cl_code = lab_codes[:nq], lab_codes[nq:]
        # Tie-break preference: smaller (label, key) is better -> larger number.
        order = np.lexsort((ckey, clab))
        pref = np.empty(nc, dtype=np.int64)
        pref[order] = np.arange(nc - 1, -1, -1, dtype=np.int64)
        scale = float(10 ** digits)
        floor_value = -(2 ** 62)
        parts = []
        for s in range(0, nq, QUERY_CHUNK_ROWS):
            e = min(nq, s + QUERY_CHUNK_ROWS)
            sc = (qv[s:e] @ cv.T) / np.outer(qn[s:e], cn)
            rk = (np.sign(sc) * np.floor(np.abs(sc) * scale + 0.5)).astype(np.int64)
            excluded = qk_code[s:e, None] == ck_code[None, :]
            if exclude_same_label:
                excluded |= ql_code[s:e, None] == cl_code[None, :]
            if k is None:
                rows, cols_ = np.nonzero(~excluded)
            else:
                comb = rk * nc + pref[None, :]
                comb[excluded] = floor_value
                kk = min(k, nc)
                if kk < nc:
                    top = np.argpartition(-comb, kk - 1, axis=1)[:, :kk]
                else:
                    top = np.tile(np.arange(nc), (e - s, 1))
                rows = np.repeat(np.arange(e - s), top.shape[1])
                cols_ = top.reshape(-1)
                keep = comb[rows, cols_] > floor_value
                rows, cols_ = rows[keep], cols_[keep]
            parts.append(pd.DataFrame({
                "_key": qkey[s + rows], "_nkey": ckey[cols_], "_nlabel": clab[cols_],
                "score": sc[rows, cols_], "_rkey": rk[rows, cols_]}))
        out = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=cols)
        for i, v in enumerate(by_vals):
            out.insert(i, f"_by{i}", v)
        return out

    return score_block


def score_blocks(queries: DataFrame, candidates: DataFrame | None = None, k: int | None = 10,
                 by: Sequence[str] = (), key: str = "item", label: str | None = None,
                 vector: str = "vector", exclude_same_label: bool = True,
                 max_block_rows: int = MAX_BLOCK_ROWS, min_block_rows: int = MIN_BLOCK_ROWS,
                 digits: int = SCORE_DIGITS) -> DataFrame:
    """Blocked scoring of queries against candidates of the same ``by`` group.

    Inputs carry ``(by..., key, [label], vector)``; vectors must already be usable
    (zero vectors are skipped here).  Returns, per query, at most ``k`` best
    candidates of every candidate block (all pairs when ``k`` is None) as
    ``(by..., item, neighbor_key, neighbor, score, rank_key)``; the caller ranks.
    """
    spark = queries.sparkSession
    same_side = candidates is None
    if same_side:
        candidates = queries
    by = list(by)
    lab = label or key
    par = spark.sparkContext.defaultParallelism

    def prep(df: DataFrame) -> DataFrame:
        grp = [F.col(b).alias(b) for b in by] if by else [F.lit(0).alias("_g0")]
        return df.select(*grp, F.col(key).cast("string").alias("_key"),
                         F.col(lab).cast("string").alias("_label"), F.col(vector).alias("_vec"))

    gcols = by if by else ["_g0"]
    q, c = prep(queries), prep(candidates)
    qn = q.groupBy(*gcols).agg(_blocks_per_group(F.count(F.lit(1)), par, max_block_rows,
                                                 min_block_rows).alias("_bq"))
    if same_side:
        # One table on both sides: one count gives both block numbers.
        sizes = qn.withColumn("_bc", F.col("_bq"))
    else:
        cn = c.groupBy(*gcols).agg(_blocks_per_group(F.count(F.lit(1)), par, max_block_rows,
                                                     min_block_rows).alias("_bc"))
        sizes = qn.join(cn, gcols)
    def h(col: Column, n: Column) -> Column:
        return F.pmod(F.xxhash64(col), n).cast("int")

    qb = (q.join(sizes, gcols)
          .withColumn("_qb", h(F.col("_key"), F.col("_bq")))
          .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.col("_bc") - 1)))
          .drop("_bq", "_bc"))
    cb = (c.join(sizes, gcols)
          .withColumn("_cb", h(F.col("_key"), F.col("_bc")))
          .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_bq") - 1)))
          .drop("_bq", "_bc"))
    keys = [*gcols, "_qb", "_cb"]
    gfields = [queries.schema[b] if by else T.StructField("_g0", T.IntegerType()) for b in gcols]
    schema = T.StructType(
        [T.StructField(f"_by{i}", f.dataType) for i, f in enumerate(gfields)]
        + [T.StructField("_key", T.StringType()), T.StructField("_nkey", T.StringType()),
           T.StructField("_nlabel", T.StringType()), T.StructField("score", T.DoubleType()),
           T.StructField("_rkey", T.LongType())])
    scored = (qb.groupBy(*keys).cogroup(cb.groupBy(*keys))
              .applyInPandas(_kernel(k, len(gcols), exclude_same_label, digits), schema))
    renames = [F.col(f"_by{i}").alias(b) for i, b in enumerate(by)]
    return scored.select(*renames, F.col("_key").alias("item"), F.col("_nkey").alias("neighbor_key"),
                         F.col("_nlabel").alias("neighbor"), "score", F.col("_rkey").alias("rank_key"))


def top_k_similar(queries: DataFrame, candidates: DataFrame | None = None, k: int = 10,
                  by: Sequence[str] = (), key: str = "item", label: str | None = None,
                  vector: str = "vector", exclude_same_label: bool = True,
                  max_block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """The ``k`` most cosine-similar candidates of every query, within its ``by`` group.

    Output: ``(by..., item, rank, neighbor, neighbor_key, score)`` with ranks
    1..min(k, available).  ``item`` is the query key; ``neighbor`` is the
    candidate label (its key unless ``label`` is given).  A query never meets
    a candidate with its own key (or label, with ``exclude_same_label``).
    """
    if k <= 0:
        raise ValueError("k must be positive")
    scored = score_blocks(queries, candidates, k, by, key, label, vector, exclude_same_label,
                          max_block_rows)
    w = Window.partitionBy(*by, "item").orderBy(F.col("rank_key").desc(), F.col("neighbor").asc(),
                                               F.col("neighbor_key").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
            .select(*by, "item", "rank", "neighbor", "neighbor_key", "score"))


def cosine_pairs(vectors: DataFrame, by: Sequence[str] = (), key: str = "item",
                 vector: str = "vector") -> DataFrame:
    """Exact cosine of every ordered pair of different keys in the same group.

    The output itself is quadratic; the blocks keep any single task bounded.
    """
    scored = score_blocks(vectors, None, None, by, key, None, vector, True)
    return scored.select(*by, "item", "neighbor", "score")


def most_frequent(counts: DataFrame, n: int, key: str = "item", count: str = "count") -> DataFrame:
    """The ``n`` keys with the highest count, ties by key (a top-n report)."""
    return counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(int(n))


def neighbor_lists(ranked: DataFrame, by: Sequence[str] = (), item: str = "item") -> DataFrame:
    """Ranked rows -> one row per item with ``neighbors: array<struct<neighbor, score>>`` in rank order."""
    return (ranked.groupBy(*by, item)
            .agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor", "score"))).alias("_n"))
            .select(*by, item, F.transform("_n", lambda x: F.struct(
                x["neighbor"].alias("neighbor"), x["score"].alias("score"))).alias("neighbors")))


def _cell_assigner(centers, probes: int, key: str, vector: str):
    """Pandas function: the ``probes`` nearest k-means cells of each unit vector, nearest first."""

    def assign(batches):
        import numpy as np

        c = np.asarray(centers, dtype=np.float64)
        c_sq = (c * c).sum(axis=1)
        p = min(probes, len(c))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            u = np.stack([np.asarray(x, dtype=np.float64) for x in pdf["_u"]])
            # Squared Euclidean distance up to the constant |u|^2 = 1.
            d = c_sq[None, :] - 2.0 * (u @ c.T)
            near = np.argsort(d, axis=1, kind="stable")[:, :p]
            out = pdf[[key, vector]].copy()
            out["cells"] = [row.tolist() for row in near.astype(np.int32)]
            yield out

    return assign


# An approximate search looks by default into this many cells, times the square root of their number.
PROBES_PER_ROOT = 0.9


def approximate_top_k(vectors: DataFrame, k: int = 10, key: str = "item", vector: str = "vector",
                      cells: int | None = None, probes: int | None = None, seed: int = 17,
                      max_iter: int = 20) -> DataFrame:
    """Approximate ``k`` nearest cosine neighbours by an inverted-file search.

    Unit vectors are clustered with MLlib k-means into ``cells`` cells (about
    the square root of the row count by default); every vector is a candidate
    in its nearest cell and a query in its ``probes`` nearest cells, and the
    probed cells are scored exactly by :func:`score_blocks`.  Work per item is
    about ``probes * n / cells`` cosines instead of ``n``; by default the probes
    grow with the square root of the number of cells, so this is about ``n ** 0.75``.  Only the centroids
    (``cells`` x dimension doubles, bounded by the cell count) reach the
    driver and the tasks.  Scores are exact cosines; only recall is traded.

    Input: usable vectors ``(key, vector)``; zero vectors are skipped.
    Output: ``(item, rank, neighbor, score)``.
    """
    import math

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from itemsim.functions.vectors import vector_normalize

    if k <= 0 or (probes is not None and probes <= 0):
        raise ValueError("k and probes must be positive")
    unit = (vectors.select(F.col(key).cast("string").alias(key), vector,
                           vector_normalize(F.col(vector)).alias("_u"))
            .where(F.col("_u").isNotNull()))
    unit = unit.persist()
    try:
        n = unit.count()
        if n == 0:
            return vectors.sparkSession.createDataFrame(
                [], "item string, rank int, neighbor string, score double")
        n_cells = cells or max(1, int(math.sqrt(n)))
        n_cells = min(n_cells, n)
        probes = probes or min(n_cells, max(3, math.ceil(PROBES_PER_ROOT * math.sqrt(n_cells))))
        model = KMeans(k=n_cells, seed=seed, maxIter=max_iter, featuresCol="_f",
                       initMode="k-means||").fit(unit.select(array_to_vector("_u").alias("_f")))
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        schema = T.StructType([T.StructField(key, T.StringType()), vectors.schema[vector],
                               T.StructField("cells", T.ArrayType(T.IntegerType()))])
        assigned = unit.mapInPandas(_cell_assigner(centers, probes, key, vector), schema)
        assigned = assigned.checkpoint(eager=True) if _has_checkpoint_dir(vectors) else assigned
        candidates = assigned.select(F.col("cells")[0].alias("cell"), key, vector)
        queries = assigned.select(F.explode("cells").alias("cell"), key, vector)
        scored = score_blocks(queries, candidates, k, ["cell"], key, None, vector, True)
        w = Window.partitionBy("item").orderBy(F.col("rank_key").desc(), F.col("neighbor").asc())
        found = (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
                 .select("item", F.col("rank").cast("int").alias("rank"), "neighbor", "score"))
        # Items whose probed cells held fewer than min(k, n - 1) others are searched
        # exactly against every vector, so no item comes back short.
        want = min(int(k), n - 1)
        short = (found.groupBy("item").count().where(F.col("count") >= want)
                 .select(F.col("item").alias(key)))
        rest = assigned.select(key, vector).join(short, key, "left_anti")
        exact = top_k_similar(rest, assigned.select(key, vector), k=k, key=key)
        return (found.join(rest.select(F.col(key).alias("item")), "item", "left_anti")
                .unionByName(exact.select("item", F.col("rank").cast("int").alias("rank"),
                                          "neighbor", "score")))
    finally:
        unit.unpersist()


def _has_checkpoint_dir(df: DataFrame) -> bool:
    from itemsim.session import checkpoint_root
    try:
        checkpoint_root(df.sparkSession)
        return True
    except RuntimeError:
        return False

"""Connected components of a graph that is spread over the cluster, and a filter for large tables of its nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.session import checkpoint_root

#: Bits of a filter, whatever the number of keys; 16 MB.
FILTER_BITS = 1 << 27


def passing(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with the column ``passes``: true for every ``key`` (not null) that ``keys`` has, and for few others.

    Before a join this leaves most rows without a partner where they are.  Tasks get one
    bit for each hash, of which there is a fixed number.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(3), column), F.lit(FILTER_BITS))

    at = keys.select(place(F.col(key)).alias("at"))
    # A word holds 32 bits, so that no sign is in the way.
    words = at.groupBy(F.shiftright("at", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at & 31))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 5, np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def known(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    return rows.withColumn("passes", known(place(F.col(key))))


def _hook(edges: DataFrame, keep: Column) -> DataFrame:
    """Links each node's neighbours ``v`` (those that ``keep`` names), and the node, to its smallest neighbour."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("node"), F.least("u", "m").alias("m"))
    moved = edges.join(least, F.col("u") == F.col("node"))
    return moved.where(keep & (F.col("v") != F.col("m"))).select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of ``edges`` (``u``, ``v``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Both keep what is connected connected, and the number of edges never grows;
    paths shrink by a factor in each round.  Only a count and a checksum reach
    the driver; each round is cut off with a checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both, F.col("v") > F.col("u")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        edges = _hook(large, F.lit(True)).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).unionByName(least).distinct().checkpoint()

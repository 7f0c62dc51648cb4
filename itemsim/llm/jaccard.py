"""Near duplicates: exact join of documents by the Jaccard similarity of their word n-grams.

1. **Classes.**  Documents with the same set of n-grams form one class; from
   here on a class counts once, however many copies it has.
2. **Clusters.**  Two sets of similarity t or more differ in few n-grams.  When
   n-grams are dealt to more parts than may differ, such sets agree in a whole
   part.  Classes that agree in a part are joined into clusters, separately
   for each range of sizes; no link crosses clusters.  Tasks join the parts they have before these are
   shuffled, so a part that countless classes have is sent once by each.
3. **T-occurrence search.**  Within a cluster, a class that is similar to a
   given one occurs in at least T of the inverted lists of its n-grams.
   Following DivideSkip, the short lists are merged, and the few longest are
   only probed by binary search for the classes that can still reach T.  The
   overlap that results is exact, and so is the decision.
4. **Components.**  Links are reduced to a spanning forest where they are found
   and joined across the cluster.

Large clusters are searched in pairs of blocks, so a task holds a bounded number
of n-grams whatever the size of a cluster.

Defined cases: a text of fewer than ``n`` words has its whole sequence as its
only n-gram; null, empty and white-space texts have none and link with nothing;
rows with equal or null ids are grouped each by its own text; a null id is the
smallest of a group only if the group has no other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.graphs import components, passing
from itemsim.llm.texts import mix, slices
from itemsim.session import checkpoint_root

#: Sizes are grouped into classes, each this much wider than the one before.
SIZE_STEP = 1.25
#: Parts beyond those that may differ, one for each so many of those.  As many parts with the fewest n-grams can be left out.
SPARE_EACH = 3
#: Parts that a task holds before it passes them on, and parts of a bucket.
HELD_PARTS, BUCKET_PARTS = 1 << 19, 1 << 21
#: N-grams of one side of a block pair.
BLOCK_GRAMS = 1 << 19


def gram_sets(text: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct lower-case word n-grams."""
    for t in slices(text):
        starts, ends, owner = t.words()
        words = t.codes(starts, ends, lower=True)
        bounds = np.searchsorted(owner, np.arange(len(t) + 1))
        grams = words
        for k in range(1, n):
            grams = mix(grams[:max(0, len(words) - k)]) + words[k:]
        grams = mix(grams)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mix(np.array([whole]) + w)[0]
                yield np.array([whole])
            else:
                yield words[:0]


def _level(size: np.ndarray | int) -> np.ndarray:
    return np.ceil(np.log(np.maximum(size, 1)) / math.log(SIZE_STEP) - 1e-9).astype(np.int64)


def levels(size: int, percent: int) -> range:
    """The size classes that a set takes part in: its own, and those that a larger partner can be in.

    A pair belongs to the size class of its larger set.
    """
    return range(int(_level(size)), int(_level(100 * size // percent)) + 1)


def node(code: int, level: int) -> int:
    """A number for the class ``code`` within a size class."""
    return code ^ (level << 56)


def part_codes(grams: np.ndarray, percent: int) -> dict[int, np.ndarray]:
    """By size class, codes such that any two sets of ``percent`` similarity share at least one.

    Similar sets agree in more parts than are spare.  The fullest of these is
    never among the spare ones that either set leaves out.  Small parts would
    also agree in sets that share no more than a passage.
    """
    size, codes, mixed = len(grams), {}, mix(grams)
    for level in levels(size, percent):
        largest = int(SIZE_STEP ** level + 1e-6)
        differ = (100 - percent) * 2 * largest // (100 + percent)
        parts = differ + 1 + differ // SPARE_EACH
        # Sorted n-grams lie in ascending parts.
        part = (((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.zeros(parts, np.uint64)
        sums[part[first]] = np.add.reduceat(mixed, first)
        fullest = np.argsort(np.bincount(part, minlength=parts) * parts + np.arange(parts))[-(differ + 1):]
        codes[level] = mix(mix(sums[fullest] + np.uint64(level)) + fullest.astype(np.uint64))
    return codes


def class_code(grams: np.ndarray) -> int:
    """The same number for equal sets, and for no others but by a 64-bit accident."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def join_parts(parts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Each distinct part with the smallest code that has it, and links ``u``, ``v`` from the other codes to that one."""
    order = np.lexsort((codes, parts))
    parts, codes = parts[order], codes[order]
    first = np.concatenate([[True], parts[1:] != parts[:-1]])[:len(parts)]
    least = codes[first][np.cumsum(first) - 1]
    other = codes != least
    return parts[first], codes[first], pa.table({"u": codes[other], "v": least[other]}).group_by(["u", "v"]).aggregate([])


def pack_parts(parts: dict[int, np.ndarray], buckets: int) -> pa.RecordBatch:
    """The parts of some nodes as one row for each bucket that gets any.

    A part that many of the nodes have is kept once; each link this leaves out
    becomes a part that only its two ends have.
    """
    codes = np.repeat(np.fromiter(parts, np.int64, len(parts)), [len(p) for p in parts.values()])
    part, code, links = join_parts(np.concatenate([*parts.values()]).view(np.int64), codes)
    u, v = links["u"].to_numpy(), links["v"].to_numpy()
    of_link = mix(mix(u.view(np.uint64)) + v.view(np.uint64)).view(np.int64)
    part, code = np.concatenate([part, of_link, of_link]), np.concatenate([code, u, v])
    bucket = part % buckets
    order = np.lexsort((code, bucket))  # a node's parts side by side compress well
    filled, first = np.unique(bucket[order], return_index=True)
    bounds = pa.array(np.append(first, len(part)).astype(np.int32))
    columns = [pa.array(filled.astype(np.int32)), *(pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (part, code))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "parts", "codes"])


def similar_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A spanning forest of the links among ``sets``, as pairs of their numbers; T-occurrence search with DivideSkip."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, gram = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    lists, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(gram, minlength=len(grams)))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    group, found = np.arange(len(sets)), []
    for q in range(len(sets)):
        own = gram[at[q]:at[q + 1]]
        length = first[own + 1] - first[own]
        if 100 * (length > 1).sum() < percent * sizes[q]:
            continue
        own, length = own[np.argsort(length)], np.sort(length)
        # A partner has at least percent of the query's n-grams, and at most its size over percent.
        need = -(-percent * sizes[q] // 100)
        skip = int(min(need - 1, need / (math.log2(length[-1]) + 1))) if length[-1] > 16 else 0
        short = own[:len(own) - skip]
        merged = np.concatenate([lists[a:b] for a, b in zip(first[short], first[short + 1])])
        shared = np.bincount(merged, minlength=len(sets))
        partners = np.flatnonzero(shared >= need - skip)
        partners = partners[partners != q]
        overlap = shared[partners]
        for g in own[len(own) - skip:]:
            held = lists[first[g]:first[g + 1]]
            place = np.minimum(np.searchsorted(held, partners), len(held) - 1)
            overlap = overlap + (held[place] == partners)
        partners = partners[100 * overlap >= percent * (sizes[q] + sizes[partners] - overlap)]
        for other in np.unique(group[partners]):
            if other != group[q]:
                found.append((q, partners[group[partners] == other][0]))
                group[group == other] = group[q]
    return np.array(found, np.int64).reshape(-1, 2)


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that is reachable by links; two
    documents link when their sets of ``n``-grams share at least ``percent``
    per cent of their union.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    @F.arrow_udf("struct<size:bigint,code:bigint,nodes:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, codes, nodes = [], [], []
        for s in gram_sets(texts, n):
            sizes.append(len(s))
            codes.append(class_code(s) if len(s) else None)
            nodes.append([node(codes[-1], level) for level in levels(len(s), percent)] if len(s) else [])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], ["size", "code", "nodes"])

    # Ids may be null or repeat with other texts, so a row is known by its id and text.
    row = F.xxhash64(key, text).alias("row")
    sets = docs.select(F.col(key).alias("id"), row, describe(F.col(text)).alias("set")).select("id", "row", "set.*").checkpoint()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_buckets = max(partitions, (sets.agg(F.sum("size")).first()[0] or 0) // BUCKET_PARTS)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {}, 0
        for batch in batches:
            for s in gram_sets(batch.column(0), n):
                code = class_code(s) if len(s) else None
                if len(s) and node(code, int(_level(len(s)))) not in parts:
                    for level, codes in part_codes(s, percent).items():
                        parts[node(code, level)] = codes
                        held += len(codes)
                if held >= HELD_PARTS:
                    yield pack_parts(parts, part_buckets)
                    parts, held = {}, 0
        if parts:
            yield pack_parts(parts, part_buckets)

    def link(table: pa.Table) -> pa.Table:
        return join_parts(*(table[c].combine_chunks().flatten().to_numpy() for c in ("parts", "codes")))[2]

    divided = docs.select(text).mapInArrow(divide, "bucket int, parts array<bigint>, codes array<bigint>")
    clusters = components(divided.groupBy("bucket").applyInArrow(link, "u bigint, v bigint"))

    # One row stands for each class of a cluster, if possible one that doesn't repeat.
    distinct = sets.where("code is not null").groupBy("code", "row").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.min(F.struct("size", "nodes")).alias("set"))
    classes = distinct.groupBy("code").agg(F.min("id").alias("id"), F.min(F.struct("copies", "row", "set")).alias("first"))
    placeable = classes.select("code", "first.row", (F.col("first.copies") > 1).alias("repeats"), "first.set.size", F.explode("first.set.nodes").alias("node"))
    members = clusters.join(placeable, "node").select("code", "component", "row", "repeats", "size").checkpoint()
    blocks = F.ceil(F.sum("size") / BLOCK_GRAMS).cast("int")
    n_blocks = members.groupBy("component").agg(blocks.alias("n_blocks"))
    total = members.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, 2 * total // BLOCK_GRAMS, min(partitions, total // (BLOCK_GRAMS >> 5)))

    own = F.pmod(F.xxhash64("code"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    placed = (members.join(n_blocks, "component").withColumn("own", own).withColumn("other", other)
              .where("n_blocks = 1 or own != other").select("code", "row", "repeats", F.when(F.col("n_blocks") > 1, F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
                      .otherwise(F.pmod(F.xxhash64("component"), F.lit(buckets))).alias("bucket"))
              .groupBy("code", "row", "repeats").agg(F.collect_set("bucket").alias("buckets")))
    # Texts compress well on their way, hashes of n-grams do not.  Most texts are in no cluster and stay where they are.
    wanted = passing(docs.select(row, F.col(text).alias("text")), members, "row").where("passes").drop("passes")
    texts = wanted.join(placed, "row").select("code", "repeats", "buckets", "text")
    rows = (texts.where("not repeats").union(texts.where("repeats").dropDuplicates(["code"]))
            .select("code", F.explode("buckets").alias("bucket"), "text"))

    def search(table: pa.Table) -> pa.Table:
        codes = table["code"].to_numpy()
        links = similar_links(list(gram_sets(table["text"], n)), percent)
        return pa.table({"u": codes[links[:, 0]], "v": codes[links[:, 1]]})

    found = components(rows.groupBy("bucket").applyInArrow(search, "u bigint, v bigint"))

    linked = classes.join(found, F.col("code") == F.col("node"), "left").select("code", F.coalesce("component", "code").alias("component"), "id")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    of_class = linked.join(least, "component").select(F.col("code").alias("class"), "component_id")
    return (sets.join(of_class, F.col("code") == F.col("class"), "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))

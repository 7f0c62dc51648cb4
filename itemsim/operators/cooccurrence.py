"""Items that the same users use.

Counting shared users means counting pairs of items within users, and a user's pairs grow with
the square of their items.  Pairs are therefore never written out.  Items are dealt into blocks, and
every user's basket goes once to each block that has an item of it.  A block counts
the neighbours of its own items, one item after the other, and hands on only the best.  A block
that gets too many baskets, because nearly everyone has one of its items, is
dealt over several tasks, whose counts are added up before the best are chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from itemsim.operators.neighbors import SCORE_DIGITS, rank_key
from itemsim.operators.ranking import position_index

BASKET_ITEMS = 256
MAX_BLOCKS = 1024
#: Items in the baskets that one task gets.
TASK_ITEMS = 4_000_000
#: More than the users of any item.
USERS = 1 << 36


def _coded(used: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., item, code)``: each item as one number, made of its place in text order and its users."""
    users = used.groupBy(*by, "item").agg(F.count(F.lit(1)).alias("users"))
    return position_index(users, ["item"], by, "place").select(*by, "item", (F.col("place") * USERS + F.col("users")).alias("code")).checkpoint()


def _named(pairs: DataFrame, coded: DataFrame, by: Sequence[str], **names: str) -> DataFrame:
    for code, name in names.items():
        pairs = pairs.join(coded.select(*by, F.col("code").alias(code), F.col("item").alias(name)), [*by, code]).drop(code)
    return pairs


def _neighbours(a: int, near: np.ndarray, codes: np.ndarray, k: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Different items in ``near`` (places in ``codes``) other than ``a``, and how often each is there; the ``k`` best."""
    if len(near) * 8 < len(codes):
        b, shared = np.unique(near, return_counts=True)
    else:
        shared = np.bincount(near)
        b = np.flatnonzero(shared)
        shared = shared[b]
    b, shared = b[b != a], shared[b != a]
    if k is None or len(b) <= k:
        return b, shared
    # The same key as rank_key().
    key = np.floor(shared / np.sqrt((codes[a] % USERS * (codes[b] % USERS)).astype(float)) * float(10 ** SCORE_DIGITS) + 0.5)
    some = np.flatnonzero(key >= np.partition(key, len(key) - k)[len(key) - k])
    some = some[np.lexsort((b[some], -key[some]))[:k]]
    return b[some], shared[some]


def _shared(used: DataFrame, coded: DataFrame, by: Sequence[str], basket: int, k: int | None) -> DataFrame:
    """``(by..., a, b, shared_users)`` in both directions, by code; with ``k`` at least the best ``k`` of each ``a``."""
    blocks = min(MAX_BLOCKS, -(-coded.count() // int(basket))) or 1
    baskets = used.join(coded, [*by, "item"]).groupBy(*by, "user").agg(F.collect_list("code").alias("items")).checkpoint()
    touched = F.explode(F.array_distinct(F.transform("items", lambda c: F.floor(c / USERS) % blocks))).alias("block")
    parts = (baskets.select(*by, F.size("items").alias("n"), touched).groupBy(*by, "block")
             .agg(F.ceil(F.sum("n") / TASK_ITEMS).alias("parts")))
    dealt = (baskets.select(*by, "user", "items", touched).join(F.broadcast(parts), [*by, "block"])
             .select(*by, "block", "parts", F.pmod(F.xxhash64("user"), "parts").alias("part"), "items"))
    schema = StructType([*(used.schema[c] for c in by), *(StructField(c, LongType()) for c in ("a", "b", "shared_users"))])

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block, whole = key[len(by)].as_py(), key[len(by) + 1].as_py() == 1
        lists = [c for c in rows["items"].chunks if len(c)]
        codes, items = np.unique(np.concatenate([c.flatten().to_numpy() for c in lists]), return_inverse=True)
        ends = np.cumsum(np.concatenate([c.value_lengths().to_numpy() for c in lists]))
        each = np.split(items, ends[:-1])
        own = np.flatnonzero((codes // USERS % blocks == block)[items])
        own = own[np.argsort(items[own], kind="stable")]
        users = np.searchsorted(ends, own, "right")
        found = [(np.zeros(0, np.int64),) * 3]
        for some in np.split(np.arange(len(own)), np.flatnonzero(np.diff(items[own])) + 1):
            a = items[own[some[0]]]
            b, shared = _neighbours(a, np.concatenate([each[u] for u in users[some]]), codes, k if whole else None)
            found.append((np.full(len(b), codes[a]), codes[b], shared))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table([*(pa.repeat(v, len(columns[0])) for v in key[:len(by)]), *map(pa.array, columns)], names=schema.names)

    return dealt.groupBy(*by, "block", "parts", "part").applyInArrow(count, schema).groupBy(*by, "a", "b").agg(F.sum("shared_users").alias("shared_users"))


def shared_users(used: DataFrame, by: Sequence[str] = ("segment",), basket: int = BASKET_ITEMS) -> DataFrame:
    """``(by..., a, b, shared_users)`` for every two items ``a < b`` that some user has both of.

    ``used`` holds each ``(by..., user, item)`` once.
    """
    coded = _coded(used, by)
    pairs = _shared(used, coded, by, basket, None).where("a < b").withColumnsRenamed({"a": "x", "b": "y"})
    return _named(pairs, coded, by, x="a", y="b").select(*by, "a", "b", "shared_users")


def co_used_neighbours(used: DataFrame, k: int = 10, by: Sequence[str] = ("segment",), basket: int = BASKET_ITEMS) -> DataFrame:
    """The ``k`` items that share most users with each item, relative to the users of both.

    ``score = shared_users / sqrt(users of the one * users of the other)``, ranked after rounding to 6
    places, ties by neighbour.  Items that share no user with another get no rows.
    """
    if k <= 0 or basket <= 0:
        raise ValueError("k and basket must be positive")
    coded = _coded(used, by)
    score = F.col("shared_users") / F.sqrt(F.col("a") % USERS * (F.col("b") % USERS))
    order = Window.partitionBy(*by, "a").orderBy(rank_key(F.col("score")).desc(), "b")
    best = _shared(used, coded, by, basket, int(k)).withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k))
    return _named(best, coded, by, a="item", b="neighbor").select(*by, "item", "rank", "neighbor", "shared_users", "score")

"""Packing tokenized documents into sequences of fixed length.

Only the histogram of piece lengths matters for how well pieces fit, and it has
no more entries than a sequence has tokens.  The driver solves the packing on
the histogram; Spark deals the places out to the pieces.

The solver works on configurations, multisets of lengths that fit into one
sequence.  The linear program asks for a number of sequences per configuration
that uses up every length.  Multiplicative weights solve it: each length has a
price that falls as the length gets covered, and a knapsack dynamic program
finds the configuration of highest price.  Its solution is rounded down, and
what is left is placed by best fit, longest pieces first.  Where rounding leaves too few
short pieces to fill gaps with, best fit alone needs fewer sequences and is taken.

Defined cases: a document without tokens makes no piece; pieces that are equal
get different places; pieces longer than a sequence are refused.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemsim.llm.tokens import ID_BYTES
from itemsim.session import checkpoint_root


def cut(docs: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """One row for each piece of each document: ``piece``, ``start``, ``length`` and its ``ids``.

    A document longer than ``capacity`` is cut into full pieces, but for the first.
    """
    n = (F.octet_length(ids) / ID_BYTES).cast("bigint")
    first = (n - 1) % capacity + 1
    pieces = docs.where(n > 0).withColumn("piece", F.explode(F.sequence(F.lit(0), ((n - 1) / capacity).cast("int"))))
    return (pieces.withColumn("start", F.when(F.col("piece") > 0, first + (F.col("piece") - 1) * capacity).otherwise(F.lit(0)).cast("bigint"))
            .withColumn("length", F.when(F.col("piece") > 0, F.lit(capacity)).otherwise(first).cast("bigint"))
            .withColumn(ids, F.substring(F.col(ids), (F.col("start") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int"))))


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """The multiset of lengths, at most ``len(prices) - 1`` in sum, of highest total price; as counts by length."""
    capacity = len(prices) - 1
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for c in range(1, capacity + 1):
        gains = value[c - 1::-1] + prices[1:c + 1]
        last[c] = k = int(gains.argmax()) + 1
        value[c] = gains[k - 1]
    counts, c = np.zeros(capacity + 1, int), capacity
    while c > 0:
        counts[last[c]] += 1
        c -= last[c]
    return counts


def fractional_packing(counts: np.ndarray, rounds: int = 300, rate: float = 4.0, step: float = 0.5) -> list[tuple[np.ndarray, float]]:
    """How often to use which configuration so that no length is used up more than ``counts`` has of it."""
    capacity = len(counts) - 1
    present = counts > 0
    share, chosen = np.zeros(capacity + 1), []
    for _ in range(rounds if present.any() else 0):
        prices = np.where(present, np.arange(capacity + 1) * np.exp(-rate * share), 0.0)
        prices[1:] = np.maximum(prices[1:], 1e-12)
        used = np.where(present, best_configuration(prices), 0)
        if not used.any():
            break
        amount = step * (counts[used > 0] / used[used > 0]).min()
        share[present] += amount * used[present] / counts[present]
        chosen.append((used, amount))
    scale = max(1.0, share.max(initial=0.0))
    return [(used, amount / scale) for used, amount in chosen]


def plan_places(counts: np.ndarray) -> pd.DataFrame:
    """Places for ``counts[l]`` pieces of every length ``l``, in as few sequences as the program or best fit alone needs."""
    plans = [deal(counts, fractional_packing(counts)), deal(counts, [])]
    return min(plans, key=lambda p: (p["sequence"] + p["n"]).max())


def deal(counts: np.ndarray, configurations: list[tuple[np.ndarray, float]]) -> pd.DataFrame:
    """Deals pieces to whole numbers of the ``configurations``, and the others by best fit.

    Each row deals ``n`` pieces of ``length``, from the one numbered ``first``
    on, to as many sequences, from ``sequence`` on, at ``offset`` in each.
    """
    capacity = len(counts) - 1
    dealt, rows, sequences = np.zeros(capacity + 1, np.int64), [], 0
    room: dict[int, list[tuple[int, int]]] = {}

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        rows.append((length, dealt[length], n, sequence, offset))
        dealt[length] += n

    for used, amount in configurations:
        n, offset = int(amount), 0
        if n:
            for length in np.repeat(np.arange(capacity + 1), used)[::-1]:
                place(length, n, sequences, offset)
                offset += length
            room.setdefault(capacity - offset, []).append((sequences, n))
            sequences += n
    free = sorted(room)
    for length in range(capacity, 0, -1):
        left = int(counts[length] - dealt[length])
        while left:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                room[capacity] = [(sequences, max(1, left // (capacity // length)))]
                free.append(capacity)
                sequences += room[capacity][0][1]
            space = free[at]
            sequence, n = room[space].pop()
            if n > left:
                room[space].append((sequence + left, n - left))
                n = left
            if not room[space]:
                free.pop(at)
                del room[space]
            place(length, n, sequence, capacity - space)
            left -= n
            if space - length not in room:
                bisect.insort(free, space - length)
            room.setdefault(space - length, []).append((sequence, n))
    return pd.DataFrame(rows, columns=["length", "first", "n", "sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` tokens as the solver finds."""
    spark = pieces.sparkSession
    checkpoint_root(spark)
    own = F.struct(F.col(length).cast("bigint").alias("length"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    pieces = pieces.checkpoint().withColumn("own", own)
    by_part = pieces.groupBy("own.length", "own.part").agg(F.count("*").alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_part.groupBy("length").agg(F.sum("n")).collect():
        if not 0 < r[0] <= capacity:
            raise ValueError(f"a piece of {r[0]} tokens doesn't fit into {capacity}")
        counts[r[0]] = r[1]
    plan = plan_places(counts).sort_values(["length", "first"])
    steps = spark.sparkContext.broadcast({name: plan[name].to_numpy() for name in plan} | {"key": plan["length"].to_numpy() << 48 | plan["first"].to_numpy()})

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        p = steps.value
        at = np.searchsorted(p["key"], lengths.to_numpy() << 48 | ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": p["sequence"][at] + ranks.to_numpy() - p["first"][at], "offset": p["offset"][at]})

    # A piece's number within its length: the pieces of earlier partitions, and those before it in its own.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select(F.struct("length", "part").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("own.length", "own.part").orderBy("own.row"))
    return (pieces.withColumn("rank", rank).join(before, F.struct("own.length", "own.part") == F.col("of"))
            .withColumn("place", place("own.length", F.col("before") + F.col("rank") - 1))
            .withColumn("sequence_id", F.col("place.sequence_id")).withColumn("offset", F.col("place.offset"))
            .drop("own", "rank", "of", "before", "place"))

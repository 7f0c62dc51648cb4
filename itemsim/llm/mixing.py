"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target size.  Its documents are repeated whole as often as
the target allows (complete epochs); the fraction that remains is sampled by
Efraimidis and Spirakis: each document draws ``u ** (1 / quality)``, the draws
are sorted within the source, and sizes are summed from the best draw on until
the budget is used up.

The sorted prefix sum needs no sort.  Draws are 48-bit numbers; each round
sums sizes by the next 8 bits within every source and goes on in the bucket
where the budget ends.  A source of any size is therefore summed before it is
shuffled, and the number of rounds grows with the logarithm of its documents.

Defined cases: null is a source of its own; documents without words cost
nothing; a source without words keeps each document once; rows that are equal
in id and size are taken or left together; an unlisted source has weight 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.session import checkpoint_root

DRAW_BITS, STEP_BITS = 48, 8
LEAST_QUALITY = 1 / 16
#: Documents beyond the sampled ones that may close the gap to a target, and the share of it that needs no closing.
CLOSING_DRAWS, CLOSE_ENOUGH = 8, 0.002


def source_targets(sources: DataFrame, budget: float, max_epochs: float = 3.0) -> DataFrame:
    """Shares ``budget`` among sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has ``source``, ``source_size`` and ``weight``; the result adds
    ``target``.  What a full source cannot take is shared among the others by
    weight: each round raises the common level (size per weight) until no
    further source is full.  Only sums reach the driver.
    """
    limit, weight = max_epochs * F.col("source_size"), F.col("weight")
    level, full = 0.0, -1
    while True:
        at_limit = limit <= level * weight
        sums = sources.agg(F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("used"), F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, 0.0).otherwise(weight)).alias("open")).first()
        if sums["full"] == full or not sums["open"]:
            level = level if sums["open"] else math.inf
            break
        full, level = sums["full"], (budget - sums["used"]) / sums["open"]
    target = F.when(weight > 0, F.least(limit, F.lit(level) * weight)).otherwise(0.0)
    return sources.withColumn("target", target)


def draw(key: Column, quality: Column, seed: int = 7) -> Column:
    """Place of a document in its source's order, lowest first: a 48-bit number from ``u ** (1 / quality)``."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) / float(1 << 53)
    weight = F.greatest(F.least(F.coalesce(quality, F.lit(LEAST_QUALITY)), F.lit(1.0)), F.lit(LEAST_QUALITY)) / LEAST_QUALITY
    return F.least(((1 - F.pow(u, 1 / weight)) * float(1 << DRAW_BITS)).cast("bigint"), F.lit((1 << DRAW_BITS) - 1))


def _limits(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole ``epochs``, the draw ``upto`` which the fraction reaches (exclusive), and the ``closing`` draws."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1)
    state = targets.select(
        "source", "source_size", "target", whole.cast("bigint").alias("epochs"),
        F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("left"), F.lit(0).cast("bigint").alias("prefix"), F.lit(2).cast("bigint").alias("n"),
    ).checkpoint()
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        s = state.select(F.col("source").alias("s"), "left", "prefix")
        inside = F.shiftright("draw", shift + STEP_BITS) == F.col("prefix")
        sums = (drawn.join(s, F.col("source").eqNullSafe(F.col("s")) & inside)
                .groupBy("source", F.shiftright("draw", shift).alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.first("left").alias("left")))
        # At most 256 buckets a source: the last whose predecessors fit into what is left.
        buckets = F.array_sort(F.collect_list(F.struct("bucket", "size", "n")))
        step = F.aggregate("b", F.struct(F.lit(0).cast("bigint").alias("bucket"), F.col("left").alias("left"), F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("done"), F.lit(0).cast("bigint").alias("size")),
                           lambda a, x: F.when(a["done"], a).otherwise(F.struct(
                               x["bucket"].alias("bucket"), (a["left"] - a["size"]).alias("left"), x["n"].alias("n"), (x["size"] > a["left"] - a["size"]).alias("done"), x["size"].alias("size"))))
        found = (sums.groupBy("source").agg(buckets.alias("b"), F.first("left").alias("left")).select(F.col("source").alias("s"), step.alias("f")))
        state = (state.join(found, F.col("source").eqNullSafe(F.col("s")), "left")
                 .select("source", "source_size", "target", "epochs", F.coalesce("f.left", "left").alias("left"), F.coalesce("f.bucket", F.shiftleft("prefix", STEP_BITS)).alias("prefix"), F.coalesce("f.n", F.lit(0)).alias("n")).checkpoint())
        if not state.where("n > 1").head(1):
            break
    state = state.withColumn("upto", F.shiftleft("prefix", shift)).drop("prefix", "n")
    # Documents before ``upto`` are taken.  A few of the others close the gap, each the largest that fits.
    state = state.withColumn("closing", F.array().cast("array<bigint>"))
    for _ in range(CLOSING_DRAWS):
        if not state.where(F.col("left") > CLOSE_ENOUGH * F.col("target")).head(1):
            break
        s = state.select(F.col("source").alias("s"), "left", "upto", "closing", "target")
        fits = (F.col("draw") >= F.col("upto")) & (F.col("size") > 0) & (F.col("size") <= F.col("left") + CLOSE_ENOUGH * F.col("target")) & ~F.array_contains("closing", F.col("draw"))
        best = (drawn.join(s, F.col("source").eqNullSafe(F.col("s")) & fits)
                .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("left")), "draw", "size")).alias("best")).withColumnRenamed("source", "s"))
        state = (state.join(best, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
                 .withColumn("left", F.col("left") - F.coalesce("best.size", F.lit(0)))
                 .withColumn("closing", F.when(F.col("best").isNotNull(), F.array_append("closing", F.col("best.draw"))).otherwise(F.col("closing"))).drop("best").checkpoint())
    return state.drop("left")


def mix_sources(docs: DataFrame, weights: DataFrame, *, key: str = "doc_id", source: str = "source", size: str = "size", quality: str = "quality", budget: float | None = None, max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """``docs`` with the struct column ``mix``: ``source_size``, ``target`` and ``times``, how often the mix takes the row.

    ``weights`` has ``source`` and ``weight``.  ``budget`` is the size of the
    whole mix, by default that of all documents.
    """
    checkpoint_root(docs.sparkSession)
    place = draw(F.struct(key, size), F.col(quality), seed)
    drawn = docs.select(F.col(source).alias("source"), F.col(size).cast("bigint").alias("size"), place.alias("draw")).checkpoint()
    w = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
    sources = (drawn.groupBy("source").agg(F.sum("size").alias("source_size")).join(w, F.col("source").eqNullSafe(F.col("s")), "left")
               .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")).checkpoint())
    total = budget if budget is not None else sources.agg(F.sum("source_size")).first()[0] or 0
    limits = _limits(drawn, source_targets(sources, total, max_epochs)).select(F.struct("*").alias("mix"))
    chosen = (place < F.col("mix.upto")) | F.array_contains("mix.closing", place)
    mix = F.struct("mix.source_size", "mix.target", (F.col("mix.epochs") + chosen.cast("bigint")).alias("times"))
    return docs.join(limits, F.col(source).eqNullSafe(F.col("mix.source")), "left").withColumn("mix", mix)


def repeat(mixed: DataFrame) -> DataFrame:
    """Every document as often as the mix takes it, without the column ``mix``."""
    return mixed.where("mix.times > 0").withColumn("mix", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("mix.times")))).drop("mix")

"""Using and judging neighbour lists that have been published.

Lists are rows ``(items, simitems, stat_date)``: an item, its neighbours joined by commas, best first, and
the day of the run.  A day may lack a run, an item its list, and an item may have several rows on a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.session import checkpoint_root
from itemsim.sources.partitions import scan_snapshot

#: Rows of users' histories whose votes one task gathers.
HISTORY_ROWS = 1 << 17


def next_item_trials(events: DataFrame) -> DataFrame:
    """``(segment, stat_date, query, item)``: each item that a user takes up, and the one before it.

    ``events`` are interactions with their ``stat_date``.  Per segment and user an item counts at its
    first time, on that event's day; a user's first item is no trial.
    """
    first = events.groupBy("segment", "user", "item").agg(F.min(F.struct("ts", "stat_date")).alias("first"))
    before = F.lag("item").over(Window.partitionBy("segment", "user").orderBy("first.ts", "item"))
    return (first.withColumn("query", before).where(F.col("query").isNotNull())
            .select("segment", F.col("first.stat_date").alias("stat_date"), "query", "item"))


def run_in_force(days: DataFrame, runs: DataFrame) -> DataFrame:
    """``(stat_date, run)``: the latest of ``runs`` before each of ``days``, null before the first run.

    Both tables are reduced to their different days first, so that one task orders a few rows.
    """
    every = (days.select("stat_date", F.lit(True).alias("asked")).distinct()
             .unionByName(runs.select("stat_date", F.lit(False).alias("asked")).distinct()))
    earlier = Window.orderBy("stat_date").rangeBetween(Window.unboundedPreceding, -1)
    return every.withColumn("run", F.max(F.when(~F.col("asked"), F.col("stat_date"))).over(earlier)).where("asked").drop("asked")


def hit_rates(trials: DataFrame, lists: DataFrame) -> DataFrame:
    """How often the item of a trial stands in the list that was in force for the item before it.

    In force are the rows of the last run before the trial's day.  Per day and segment: ``trials``,
    ``covered`` (there was a list), ``hits``, ``hit_rate`` and ``mrr``, the mean of 1 / position.
    """
    served = lists.groupBy(F.col("stat_date").alias("run"), F.col("items").alias("query")).agg(F.collect_set("simitems").alias("served"))
    places = F.transform("served", lambda s: F.nullif(F.array_position(F.split(s, ","), F.col("item")), F.lit(0)))
    judged = (trials.join(run_in_force(trials, lists), "stat_date").join(served, ["run", "query"], "left")
              .select("stat_date", "segment", F.col("served").isNotNull().alias("covered"), F.array_min(places).alias("place")))
    n, hits = F.count(F.lit(1)), F.count("place")
    return judged.groupBy("stat_date", "segment").agg(
        n.alias("trials"), F.count_if("covered").alias("covered"), hits.alias("hits"), (hits / n).alias("hit_rate"),
        (F.coalesce(F.sum(1 / F.col("place")), F.lit(0.0)) / n).alias("mrr"))


def recommendations(history: DataFrame, lists: DataFrame, members: DataFrame, as_of: int, k: int = 10) -> DataFrame:
    """``k`` unused items for each user and segment, voted for by the lists of the items that they have.

    ``history`` holds interactions, ``members`` the items of each segment as ``(segment, item)``.  An item gets
    one vote from each item of the user's history in the segment that lists it.  Ties go to the best
    place in any of these lists, then to the smaller id.  Output: ``(segment, user, rank, item, support)``.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    spark = history.sparkSession
    checkpoint_root(spark)
    has = history.select("segment", "user", "item").distinct().checkpoint()
    near = F.posexplode(F.array_remove(F.split("simitems", ","), "")).alias("place", "near")
    served = scan_snapshot(lists, as_of).select(F.col("items").alias("item"), near).groupBy("item", "near").agg(F.min("place").alias("place"))
    served = served.join(members.select("segment", F.col("item").alias("near")).distinct(), "near")
    # A history brings many times its rows in votes, so these are dealt to as many tasks as it needs, before any task gathers them.
    tasks = max(spark.sparkContext.defaultParallelism, has.count() // HISTORY_ROWS)
    votes = (has.join(served, ["segment", "item"]).select("segment", "user", F.col("near").alias("item"), "place").repartition(tasks, "user", "item")
             .groupBy("segment", "user", "item").agg(F.count(F.lit(1)).alias("support"), F.min("place").alias("place")))
    new = (votes.join(has.select("user", "item").repartition(tasks, "user", "item"), ["user", "item"], "left_anti")
           .repartition(tasks, "segment", "user"))
    order = Window.partitionBy("segment", "user").orderBy(F.desc("support"), "place", "item")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k)).select("segment", "user", "rank", "item", "support")

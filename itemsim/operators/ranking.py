"""Distributed row numbering.

``row_number()`` over a window without (or with a coarse) partition key moves a
whole group into one task.  :func:`position_index` numbers rows the way
``zipWithIndex`` does instead: range-partition and sort on the ordering, count
each group's rows per partition, and add the running total of the preceding
partitions.  A hot group is split across as many tasks as its range spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.session import checkpoint_root


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_index(df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (),
                   name: str = "idx", num_partitions: int | None = None,
                   checkpoint: bool = True) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its ``by`` group under ``order``.

    ``order`` should make rows of a group totally ordered, or tie only rows that
    are interchangeable.  The numbered intermediate is checkpointed (reliably, to
    ``spark.checkpoint.dir``) so that partition ids stay fixed between the count
    and the numbering even if executors are lost.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by] + [_as_col(o) for o in order]
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id()))
    if checkpoint:
        checkpoint_root(spark)
        tagged = tagged.checkpoint(eager=True)
    stats = tagged.groupBy("_p", *by).agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*by) if by else Window).orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    out = tagged.join(stats, ["_p", *by])
    return out.withColumn(name, (F.col("_off") + F.col("_m") - F.col("_m0")).cast("long")).drop(
        "_p", "_m", "_m0", "_c", "_off")

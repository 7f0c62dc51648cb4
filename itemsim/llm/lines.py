"""Removal of lines that many documents share.

Lines are compared by key: white space at both ends is stripped and A-Z is
lower-cased.  Keys are hashed (128 bits), documents are counted per hash, and a
key found in enough documents loses its lines everywhere but in the document
with the largest id, so one copy of every passage stays.  Other lines are put
together again in their order.

Only hashes and ids are shuffled for the counts; texts are shuffled once, to meet
their own list of dropped keys.  Within one document 64 bits tell its keys apart.

Defined cases: a null or empty text is one empty line; a null id sorts below
all others; rows with the same id count as one document; further columns pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    return F.translate(F.btrim(line, F.lit(SPACES)), _UPPER, _LOWER)


def _code(line: Column) -> Column:
    """128 bits that stand for the line's key."""
    key = line_key(line)
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_shared_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` rid of shared lines, and the struct column ``lines``: ``n_lines`` before and ``n_dropped``."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    long = F.filter(lines, lambda x: F.char_length(line_key(x)) >= min_chars)
    held = docs.select(F.col(key).alias("id"), F.explode(F.transform(long, _code)).alias("code"))
    shared = (held.groupBy("code").agg(F.count_distinct(F.struct("id")).alias("n_docs"), F.max("id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("code", "keeper"))
    dropped = (held.join(shared, "code").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id").agg(F.collect_set("code.a").alias("dropped")).select(F.col("id").alias("dropped_id"), "dropped"))
    joined = docs.join(dropped, F.col(key).eqNullSafe(F.col("dropped_id")), "left").drop("dropped_id")
    kept = F.filter(lines, lambda x: (F.char_length(line_key(x)) < min_chars) | ~F.array_contains("dropped", F.xxhash64(line_key(x))))
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(kept)
    return (joined.withColumn("lines", F.struct(lines.alias("all"), kept.alias("kept")))
            .withColumn(text, F.array_join("lines.kept", "\n"))
            .withColumn("lines", F.struct(F.size("lines.all").cast("bigint").alias("n_lines"), (F.size("lines.all") - F.size("lines.kept")).cast("bigint").alias("n_dropped")))
            .drop("dropped"))

"""Documents that share most of a few keywords.

Joining documents on a keyword pairs up all that have it, which a common keyword makes
endless.  Here every document looks itself up under each subset of its keywords instead.  A
subset lists only the first documents in label order: whoever shares exactly these
keywords and comes later is beaten by those listed, for they share at least as much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.operators.neighbors import rank_key

MAX_WORDS = 8


def top_k_overlap(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with another label that share most words with each document, at least one.

    ``docs``: ``doc``, ``label``, ``copies`` and ``words``, an array of at most ``MAX_WORDS`` different structs
    ``(word, weight)``.  Ties go to the higher sum of the shared words' weights, rounded to 6 places, then
    to the smaller label.  A document with copies can stand in a list several times.
    Output: ``(doc, rank, neighbor, shared)``; documents without such neighbours get no rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    docs = docs.where(F.size("words") > 0).select("doc", "label", "copies", F.array_sort("words").alias("words"))
    too_many = F.raise_error(F.lit(f"a document has more than {MAX_WORDS} words"))
    subsets = F.sequence(F.lit(1), F.when(F.size("words") > MAX_WORDS, too_many.cast("int")).otherwise((F.pow(F.lit(2), F.size("words")) - 1).cast("int")))
    asked = docs.withColumn("subset", F.explode(subsets)).withColumn("subset", F.filter("words.word", lambda w, i: F.getbit("subset", i) == 1))
    first = F.row_number().over(Window.partitionBy("subset", "label").orderBy("doc"))
    place = F.row_number().over(Window.partitionBy("subset").orderBy("label", "doc"))
    # One label may be the asking document's own, so that k of each and 2 k in all are enough.
    listed = asked.withColumn("place", first).where(F.col("place") <= k).withColumn("place", place).where(F.col("place") <= 2 * k)
    lists = listed.groupBy("subset").agg(F.collect_list(F.struct("label", "doc", "copies", F.col("words.word").alias("word"))).alias("near"))
    found = asked.join(lists, "subset").select("doc", "label", "words", F.size("subset").alias("size"), F.explode("near").alias("other"))
    both = F.filter("words", lambda w: F.array_contains("other.word", w["word"]))
    found = (found.where(F.col("label") != F.col("other.label")).withColumn("both", both)
             # Every two documents meet once: under all the words that they share.
             .where(F.size("both") == F.col("size"))
             .select("doc", F.col("size").alias("shared"), F.aggregate("both.weight", F.lit(0.0), lambda a, w: a + w).alias("weight"),
                     F.col("other.label").alias("neighbor"), F.explode(F.sequence(F.lit(1), F.least("other.copies", F.lit(k)).cast("int"))).alias("copy")))
    order = Window.partitionBy("doc").orderBy(F.desc("shared"), rank_key(F.col("weight")).desc(), "neighbor")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("doc", "rank", "neighbor", "shared")

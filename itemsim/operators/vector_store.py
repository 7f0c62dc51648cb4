"""Persisting embedding tables with metadata and validating them on load."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def vector_problem(vector: str, dim: int):
    v = F.col(vector)
    return (F.when(v.isNull(), F.lit("null vector"))
            .when(F.size(v) != int(dim), F.lit("wrong dimension"))
            .when(~F.forall(v, lambda x: x.isNotNull()), F.lit("null element")))


def save_embeddings(vectors: DataFrame, path: str, key: str = "pak_id", vector: str = "vector",
                    dim: int = 32, quarantine: str | None = None) -> dict:
    """Writes ``<path>/data`` (Parquet ``key, vector``) and ``<path>/metadata`` (JSON).

    Invalid rows (NULL vector, other length, NULL element) go to ``quarantine``.
    Exact repeats are written once; a key with two different valid vectors fails
    the job before anything is written.  ``path`` must not exist yet.
    """
    tagged = vectors.select(key, vector).withColumn("reason", vector_problem(vector, dim))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    per_key = valid.groupBy(key).agg(F.min(vector).alias("_lo"), F.max(vector).alias("_hi"))
    conflicts = per_key.where(F.col("_lo") != F.col("_hi")).select(key).limit(5).collect()
    if conflicts:
        raise ValueError(f"conflicting vectors for {key} values {[r[0] for r in conflicts]} ...")
    if quarantine:
        tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    per_key.select(key, F.col("_lo").alias(vector)).write.mode("errorifexists").parquet(f"{path}/data")
    spark = vectors.sparkSession
    rows = spark.read.parquet(f"{path}/data").count()
    meta = {"key": key, "vector": vector, "dim": int(dim), "rows": int(rows)}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(f"{path}/metadata")
    return meta


def load_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Reads an embedding table saved by :func:`save_embeddings`, checking dimension and row count."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    data = spark.read.parquet(f"{path}/data")
    v = meta["vector"]
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.min(F.size(v)).alias("lo"),
                     F.max(F.size(v)).alias("hi")).first()
    if stats["n"] != meta["rows"]:
        raise ValueError(f"row count {stats['n']} differs from the metadata's {meta['rows']}")
    if stats["n"] and not (stats["lo"] == stats["hi"] == meta["dim"]):
        raise ValueError(f"vector dimension {stats['lo']}..{stats['hi']} differs from {meta['dim']}")
    return data


def lookup_vectors(items: DataFrame, vectors: DataFrame, key: str = "pak_id", vector: str = "vector",
                   on_missing: str = "null") -> DataFrame:
    """Attaches each item's vector: ``items`` (with ``key``) left-joined to ``(key, vector)``.

    ``on_missing='null'`` leaves NULL for an item without a vector;
    ``'raise'`` fails the job at the first such item (checked on the executors
    with ``raise_error``, so nothing is collected); ``'drop'`` leaves it out.
    """
    if on_missing not in ("null", "raise", "drop"):
        raise ValueError("on_missing must be 'null', 'raise' or 'drop'")
    how = "inner" if on_missing == "drop" else "left"
    out = items.join(vectors.select(key, vector), key, how)
    if on_missing == "raise":
        out = out.withColumn(vector, F.when(F.col(vector).isNotNull(), F.col(vector)).otherwise(
            F.raise_error(F.concat(F.lit(f"no vector for {key} "), F.col(key).cast("string")))))
    return out

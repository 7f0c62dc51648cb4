"""Ingesting raw log files: schema check, quarantine of unusable rows, day-partitioned output.

Clean rows are written partitioned by ``stat_date`` with dynamic partition
overwrite, so a run replaces exactly the days present in its input, in both
tables, and a rerun after a stop produces the same tables.  Unusable rows go, with a reason, only to
the quarantine table; clean plus quarantined rows are the input, each once.
Rows without a day are kept there by the input they came from (``undated_from``), and each
run replaces those of its own input: once their day is corrected, they leave the quarantine.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemsim.functions.numbers import SPACES
from itemsim.sources.tables import path_exists

# Name that Spark gives the folder of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ACTION_LOG_SCHEMA = T.StructType([
    T.StructField("imei", T.StringType()), T.StructField("pak_id", T.StringType()),
    T.StructField("oper_event", T.IntegerType()), T.StructField("oper_time", T.StringType()),
    T.StructField("stat_date", T.LongType())])

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("umid", T.StringType()), T.StructField("imei", T.StringType()),
    T.StructField("app_name", T.StringType()), T.StructField("event_name", T.StringType()),
    T.StructField("misc_map", T.MapType(T.StringType(), T.StringType())),
    T.StructField("event_tm", T.StringType()), T.StructField("stat_date", T.LongType())])


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.btrim(F.col(c), F.lit(SPACES)) == "")


def action_log_problem(df: DataFrame | None = None) -> Column:
    """Why an action-log row is unusable, or NULL when it is usable."""
    return (F.when(_blank("imei"), F.lit("imei missing"))
            .when(_blank("pak_id"), F.lit("pak_id missing"))
            .when(_blank("oper_time"), F.lit("oper_time missing"))
            .when(F.col("stat_date").isNull(), F.lit("stat_date missing")))


def event_log_problem(df: DataFrame | None = None) -> Column:
    """Why a client-log row is unusable, or NULL when it is usable (device ids are not judged)."""
    return (F.when(_blank("umid"), F.lit("umid missing"))
            .when(_blank("event_name"), F.lit("event_name missing"))
            .when(_blank("event_tm"), F.lit("event_tm missing"))
            .when(F.col("misc_map").isNull(), F.lit("misc_map missing"))
            .when(F.col("stat_date").isNull(), F.lit("stat_date missing")))


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raises when the files' columns or types differ from the declared schema."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        wrong = sorted(n for n in set(got) & set(want) if got[n] != want[n])
        raise ValueError(f"input does not match the declared schema: missing {missing}, "
                         f"unexpected {extra}, wrong type {wrong}")


def ingest(spark: SparkSession, source: str, declared: T.StructType, problem: Column,
           output: str, quarantine: str, date_col: str = "stat_date") -> DataFrame:
    """Reads ``source`` (Parquet) under ``declared``, writes clean rows to ``output`` and
    unusable ones (with ``reason``) to ``quarantine``; returns the clean table."""
    check_schema(spark.read.parquet(source).schema, declared)
    raw = spark.read.schema(declared).parquet(source).withColumn("reason", problem)
    clean, bad = raw.where(F.col("reason").isNull()).drop("reason"), raw.where(F.col("reason").isNotNull())
    name = f"input-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    bad = bad.withColumn("undated_from", F.when(F.col(date_col).isNull(), F.lit(name)))
    counts = {r[date_col]: r for r in raw.groupBy(date_col).agg(F.count_if(F.col("reason").isNull()).alias("clean"), F.count("reason").alias("bad")).collect()}
    # A day of the input that has no rows for one of the tables is emptied there.
    no_clean = [f"{date_col}={day}" for day, r in counts.items() if not r["clean"]]
    no_bad = [f"{date_col}={day}/undated_from={NULL_PARTITION}" for day, r in counts.items() if not r["bad"]]
    if None not in counts:
        no_bad.append(f"{date_col}={NULL_PARTITION}/undated_from={name}")
    for table, rows, by, emptied in ((output, clean, [date_col], no_clean), (quarantine, bad, [date_col, "undated_from"], no_bad)):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)
        for folder in emptied:
            if path_exists(spark, f"{table}/{folder}"):
                rows.drop(*by).limit(0).write.mode("overwrite").parquet(f"{table}/{folder}")
    return spark.read.schema(declared).parquet(output).select(*declared.fieldNames())


def ingest_action_log(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Action-log ingestion: rows without device, package, time or day are quarantined."""
    return ingest(spark, source, ACTION_LOG_SCHEMA, action_log_problem(), output, quarantine)


def ingest_event_log(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Client-log ingestion: rows without user, event name, time, map or day are quarantined."""
    return ingest(spark, source, EVENT_LOG_SCHEMA, event_log_problem(), output, quarantine)

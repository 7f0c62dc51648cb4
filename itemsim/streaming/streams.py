"""Structured Streaming jobs over arriving log files.

Every job reads its log as a file stream and keeps its progress in a checkpoint folder.  Each
micro-batch is reduced to a partial result (counts or partial sequences) in a folder of its own, so no
state is held between batches.  A batch that is replayed after a stop replaces its own
folder instead of adding to it, so a restart neither loses nor double-counts rows.

Partial results can be merged in any grouping.  Once ``MERGE_AFTER`` batches have come
together, all finished ones are merged into a new version of the whole, which counts from the moment it is
complete.  Readers take the last complete version and the batches after it.  Folders that this makes
superfluous are left in place, for the library deletes nothing of earlier runs; ``superseded`` lists them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemsim.operators import interactions as I
from itemsim.sources.ingest import ACTION_LOG_SCHEMA, EVENT_LOG_SCHEMA
from itemsim.sources.tables import child_names, path_exists

MERGE_AFTER = 64


def read_log_stream(spark: SparkSession, source: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet log files under ``source`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


@dataclass(frozen=True)
class Partials:
    """How a stream's rows become a partial result of type ``schema``, and how such results are merged."""

    schema: str
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def _versions(spark: SparkSession, sink: str) -> tuple[int, list[int]]:
    """The last batch of the last complete merged version (-1 without one), and the batches after it."""
    def numbers(folder: str) -> list[int]:
        return sorted(int(n.partition("=")[2]) for n in child_names(spark, f"{sink}/{folder}") if "=" in n)

    merged = max((n for n in numbers("merged") if path_exists(spark, f"{sink}/merged/upto={n}/_SUCCESS")), default=-1)
    return merged, [n for n in numbers("batches") if n > merged]


def _read(spark: SparkSession, sink: str, partials: Partials, before: int | None = None) -> DataFrame:
    merged, batches = _versions(spark, sink)
    paths = [f"{sink}/merged/upto={merged}"] * (merged >= 0) + [f"{sink}/batches/batch_id={n}" for n in batches if before is None or n < before]
    if not paths:
        return spark.createDataFrame([], partials.schema)
    return spark.read.schema(partials.schema).parquet(*paths)


def superseded(spark: SparkSession, sink: str) -> list[str]:
    """Folders of a sink that a complete merged version replaces, for clean-up jobs."""
    merged, _ = _versions(spark, sink)
    every = [f"{folder}/{n}" for folder in ("batches", "merged") for n in child_names(spark, f"{sink}/{folder}") if "=" in n]
    return [f"{sink}/{n}" for n in every if int(n.partition("=")[2]) < merged + n.startswith("batches")]


def run_stream(stream: DataFrame, sink: str, checkpoint: str, partials: Partials, available_now: bool = True):
    """Starts the stream into ``sink``; with ``available_now`` it processes every
    available file and returns after the query stops."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials.reduce(batch).write.mode("overwrite").parquet(f"{sink}/batches/batch_id={int(batch_id)}")
        # Only this batch can still be replayed; all before it are final.
        if len(_versions(spark, sink)[1]) > MERGE_AFTER:
            partials.merge(_read(spark, sink, partials, batch_id)).write.mode("overwrite").parquet(f"{sink}/merged/upto={int(batch_id) - 1}")

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def _up_to_date(stream: DataFrame, sink: str, checkpoint: str, partials: Partials) -> DataFrame:
    """Takes in what has arrived and returns the merged result."""
    run_stream(stream, sink, checkpoint, partials)
    return partials.merge(_read(stream.sparkSession, sink, partials))


def _counts(schema: str, keys: list[str], **counts) -> Partials:
    """Partial counts by ``keys``; they are merged by adding them."""
    return Partials(schema, lambda rows: rows.groupBy(*keys).agg(*[c.alias(n) for n, c in counts.items()]),
                    lambda parts: parts.groupBy(*keys).agg(*[F.sum(n).cast("long").alias(n) for n in counts]))


# ---------------------------------------------------------------- sequences
def _sequences() -> Partials:
    """Partial sequences ordered by time, then item."""
    return Partials("segment string, user string, part array<struct<ts:string,item:string>>",
                    lambda rows: rows.groupBy("segment", "user").agg(F.array_sort(F.collect_list(F.struct("ts", "item"))).alias("part")),
                    lambda parts: parts.groupBy("segment", "user").agg(F.array_sort(F.flatten(F.collect_list("part"))).alias("part")))


def action_events_stream(stream: DataFrame, catalog: DataFrame, as_of: int, code: int = 1) -> DataFrame:
    """Action rows joined to the fixed catalog snapshot (no stat_date bound)."""
    log = stream.where((F.col("oper_event") == F.lit(int(code))) & F.col("imei").isNotNull()
                       & (F.col("imei") != "") & F.col("pak_id").isNotNull()
                       & F.col("oper_time").isNotNull())
    snap = (catalog.where(F.col("stat_date") == F.lit(int(as_of)))
            .select("pak_id", I.category_segment(F.col("app_category_id")).alias("segment"))
            .where(F.col("segment").isNotNull()))
    return log.join(snap, "pak_id").select(F.col("imei").alias("user"), F.col("pak_id").alias("item"),
                                           F.col("oper_time").alias("ts"), "segment")


def install_events_stream(stream: DataFrame, application: DataFrame, package_map: DataFrame,
                          as_of: int, keep_day: bool = False) -> DataFrame:
    """Valid installs joined to the fixed application and package snapshots (no date window)."""
    log = I.valid_device_events(I.install_events(stream)).where(
        F.col("umid").isNotNull() & F.col("event_tm").isNotNull())
    from itemsim.functions.numbers import integral_key
    log = log.select("umid", "app_name", "event_tm", "stat_date",
                     integral_key(F.col("misc_map").getItem("appid")).alias("fid")).where(
        F.col("fid").isNotNull())
    ev = log.join(I.package_dimension(application, package_map, as_of), "fid").withColumn(
        "segment", I.client_segment(F.col("fcategoryid"), F.col("app_name"))).where(
        F.col("segment").isNotNull())
    cols = [F.col("umid").alias("user"), F.col("packageid").cast("string").alias("item"),
            F.col("event_tm").alias("ts"), "segment"]
    if keep_day:
        cols += ["stat_date", "packageid"]
    return ev.select(*cols)


def stream_action_sequences(spark: SparkSession, source: str, catalog: DataFrame, as_of: int,
                            sink: str, checkpoint: str, code: int = 1,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps per-user action sequences up to date as action-log files arrive."""
    events = action_events_stream(read_log_stream(spark, source, ACTION_LOG_SCHEMA,
                                                  max_files_per_trigger), catalog, as_of, code)
    return _up_to_date(events, sink, checkpoint, _sequences()).select("segment", "user", F.col("part.item").alias("items"))


def stream_install_sequences(spark: SparkSession, source: str, application: DataFrame,
                             package_map: DataFrame, as_of: int, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps per-user install sequences up to date from the client event stream."""
    events = install_events_stream(read_log_stream(spark, source, EVENT_LOG_SCHEMA,
                                                   max_files_per_trigger), application, package_map, as_of)
    return _up_to_date(events, sink, checkpoint, _sequences()).select("segment", "user", F.col("part.item").alias("items"))


# ---------------------------------------------------------------- running counts
def stream_daily_item_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-arrival-day counts of action events per package and action code."""
    rows = read_log_stream(spark, source, ACTION_LOG_SCHEMA, max_files_per_trigger).where(
        F.col("pak_id").isNotNull() & F.col("stat_date").isNotNull() & F.col("oper_event").isNotNull())
    return _up_to_date(rows, sink, checkpoint, _counts(
        "stat_date bigint, pak_id string, oper_event int, events bigint", ["stat_date", "pak_id", "oper_event"], events=F.count(F.lit(1))))


def event_day(ts) -> "F.Column":
    """``yyyyMMdd`` of a ``yyyy-MM-dd...`` time whose date is real, else NULL."""
    head = F.substring(ts, 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    ok = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == head)
    return F.when(ok, F.date_format(parsed, "yyyyMMdd").cast("long"))


def stream_late_row_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival day: all rows, rows with an earlier or later event day, and unreadable times."""
    rows = read_log_stream(spark, source, ACTION_LOG_SCHEMA, max_files_per_trigger).where(F.col("stat_date").isNotNull())
    day = event_day(F.col("oper_time"))
    return _up_to_date(rows, sink, checkpoint, _counts(
        "stat_date bigint, rows bigint, late bigint, early bigint, unreadable bigint", ["stat_date"], rows=F.count(F.lit(1)),
        late=F.count_if(day < F.col("stat_date")), early=F.count_if(day > F.col("stat_date")), unreadable=F.count_if(day.isNull())))


def stream_daily_install_counts(spark: SparkSession, source: str, application: DataFrame,
                                package_map: DataFrame, as_of: int, sink: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival day, segment and package: valid installs and distinct users."""
    events = install_events_stream(read_log_stream(spark, source, EVENT_LOG_SCHEMA,
                                                   max_files_per_trigger),
                                   application, package_map, as_of, keep_day=True)
    by_user = _up_to_date(events, sink, checkpoint, _counts(
        "stat_date bigint, segment string, packageid bigint, user string, n bigint", ["stat_date", "segment", "packageid", "user"], n=F.count(F.lit(1))))
    return by_user.groupBy("stat_date", "segment", "packageid").agg(
        F.sum("n").cast("long").alias("installs"), F.count("user").alias("users"))

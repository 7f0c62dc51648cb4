"""From raw logs and dimension snapshots to segmented ``(user, item, ts, segment)`` events.

Two log families feed the behaviour jobs:

- the store's action log (``imei, pak_id, oper_event, oper_time, stat_date``),
  joined to the app catalog snapshot on ``pak_id``;
- the client event log (``umid, imei, app_name, event_name, misc_map, event_tm,
  stat_date``), whose ``misc_map['appid']`` is joined to the application and
  package-mapping snapshots.

Joins are plain equi-joins on the catalog keys; the dimension side is a single
day's snapshot, so adaptive execution turns them into broadcast joins when the
snapshot is small and keeps a (skew-split) sort-merge join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.functions.devices import valid_device
from itemsim.functions.numbers import integral_key, reads_as_one
from itemsim.sources.partitions import scan_history, scan_lookback, scan_snapshot, shift_stat_date

# Client package names of the two log senders that count as store traffic.
STORE_CLIENT = "com.example.market"
GAME_CLIENT = "com.example.gamehub"

INTERACTION_COLUMNS = ("user", "item", "ts", "segment")


# ---------------------------------------------------------------- segment rules
def category_segment(category: Column) -> Column:
    """Catalog rule of the daily jobs: 'app' for categories 1-33, 'game' for 34-50, else NULL."""
    return (F.when(category.between(1, 33), F.lit("app"))
            .when(category.between(34, 50), F.lit("game")))


def legacy_segment(category: Column) -> Column:
    """Rule of the exploratory jobs: 'game' for categories 14-31, 'store' for any other non-NULL one."""
    return (F.when(category.between(14, 31), F.lit("game"))
            .when(category.isNotNull(), F.lit("store")))


def client_segment(fcategoryid: Column, client: Column,
                   store_client: str = STORE_CLIENT, game_client: str = GAME_CLIENT) -> Column:
    """Rule of the client-log jobs: apps (category 1) count only from the store client;
    games (category 2) count from the store or the games client."""
    return (F.when((fcategoryid == 1) & (client == store_client), F.lit("app"))
            .when((fcategoryid == 2) & client.isin(store_client, game_client), F.lit("game")))


def catalog_segments(catalog: DataFrame, as_of: int) -> DataFrame:
    """Each distinct ``(pak_id, app_category_id)`` of the snapshot labelled under both rule sets."""
    snap = scan_snapshot(catalog, as_of).where(F.col("app_category_id").isNotNull())
    return (snap.select("pak_id", "app_category_id").distinct()
            .withColumn("segment", category_segment(F.col("app_category_id")))
            .withColumn("legacy_segment", legacy_segment(F.col("app_category_id"))))


# ---------------------------------------------------------------- action log
def action_interactions(action_log: DataFrame, catalog: DataFrame, as_of: int, code: int = 1,
                        keyed_by: str = "pak_id", segment_rule: str = "category",
                        segments: tuple[str, ...] | None = None, history_bound: bool = True,
                        keep_day: bool = False) -> DataFrame:
    """Action-log history up to ``as_of`` with one action code, joined to the catalog snapshot.

    ``keyed_by='pak_id'`` keys items by package id (daily job); ``'app_name'``
    keys them by display name, so apps sharing a name merge (exploratory jobs).
    ``segment_rule`` is ``'category'`` (app/game) or ``'legacy'`` (store/game).
    Every matching (log row, snapshot row) pair is one event.  With
    ``history_bound=False`` every log partition is read (monitoring jobs);
    ``keep_day`` keeps the log's ``stat_date`` as a fifth column.
    """
    if keyed_by not in ("pak_id", "app_name"):
        raise ValueError("keyed_by must be 'pak_id' or 'app_name'")
    rule = {"category": category_segment, "legacy": legacy_segment}.get(segment_rule)
    if rule is None:
        raise ValueError("segment_rule must be 'category' or 'legacy'")
    log = scan_history(action_log, as_of) if history_bound else action_log
    log = (log
           .where((F.col("oper_event") == F.lit(int(code)))
                  & F.col("imei").isNotNull() & (F.col("imei") != "")
                  & F.col("pak_id").isNotNull() & F.col("oper_time").isNotNull())
           .select("imei", "pak_id", "oper_time", "stat_date"))
    snap = (scan_snapshot(catalog, as_of)
            .select("pak_id", "app_name", rule(F.col("app_category_id")).alias("segment"))
            .where(F.col("segment").isNotNull()))
    if segments is not None:
        snap = snap.where(F.col("segment").isin(*segments))
    if keyed_by == "app_name":
        snap = snap.where(F.col("app_name").isNotNull())
    events = log.join(snap.drop("stat_date"), "pak_id")
    cols = [F.col("imei").alias("user"), F.col(keyed_by).alias("item"),
            F.col("oper_time").alias("ts"), "segment"]
    return events.select(*cols, *(["stat_date"] if keep_day else []))


# ---------------------------------------------------------------- client event log
def install_events(event_log: DataFrame) -> DataFrame:
    """Successful installs: ``install_status`` whose map flags ``status`` and ``type`` both read as 1."""
    m = F.col("misc_map")
    return event_log.where((F.col("event_name") == "install_status")
                           & reads_as_one(m.getItem("status")) & reads_as_one(m.getItem("type")))


def detail_view_events(event_log: DataFrame) -> DataFrame:
    """Detail-page views: ``update_page_params`` with ``_page_`` exactly 'detail'."""
    return event_log.where((F.col("event_name") == "update_page_params")
                           & F.coalesce(F.col("misc_map").getItem("_page_") == "detail", F.lit(False)))


def valid_device_events(event_log: DataFrame, device_col: str = "imei") -> DataFrame:
    """Events whose device id passes :func:`itemsim.functions.devices.valid_device`."""
    return event_log.where(valid_device(F.col(device_col)))


def active_package_map(package_map: DataFrame, as_of: int) -> DataFrame:
    """Snapshot rows with ``fstatus = 1`` and a package id (all columns kept, repeats kept)."""
    return scan_snapshot(package_map, as_of).where(
        (F.col("fstatus") == 1) & F.col("packageid").isNotNull())


def package_dimension(application: DataFrame, package_map: DataFrame, as_of: int) -> DataFrame:
    """Application snapshot joined to its active packages: ``fid, fname, fcategoryid, packageid``.

    Both inputs are one-day dimension snapshots, so this small join is done
    before touching the log.
    """
    apps = scan_snapshot(application, as_of).select("fid", "fname", "fcategoryid")
    packs = active_package_map(package_map, as_of).select(F.col("appid").alias("fid"), "packageid")
    return apps.join(packs, "fid")


def client_events(event_log: DataFrame, kind: str = "install") -> DataFrame:
    """Usable installs or detail-page views: ``umid, app_name, event_tm, stat_date, fid``."""
    if kind not in ("install", "detail_view"):
        raise ValueError("kind must be 'install' or 'detail_view'")
    log = install_events(event_log) if kind == "install" else detail_view_events(event_log)
    return (valid_device_events(log)
            .where(F.col("umid").isNotNull() & F.col("event_tm").isNotNull())
            .select("umid", "app_name", "event_tm", "stat_date",
                    integral_key(F.col("misc_map").getItem("appid")).alias("fid"))
            .where(F.col("fid").isNotNull()))


def client_interactions(event_log: DataFrame, application: DataFrame, package_map: DataFrame,
                        as_of: int, days: int | None = 7, kind: str = "install",
                        keyed_by: str = "packageid", segments: tuple[str, ...] | None = None,
                        store_client: str = STORE_CLIENT, game_client: str = GAME_CLIENT,
                        start: int | None = None, keep_day: bool = False) -> DataFrame:
    """Segmented events of the client log through the application and package snapshots.

    ``kind`` is ``'install'`` or ``'detail_view'``; ``days`` is the lookback
    (``None`` reads every partition) and ``start`` a first day in its place; ``keyed_by`` is
    ``'packageid'`` (decimal text) or ``'fname'`` (application name, same-name apps
    merge).  ``keep_day`` keeps the log's ``stat_date`` as a fifth column.
    """
    if keyed_by not in ("packageid", "fname"):
        raise ValueError("keyed_by must be 'packageid' or 'fname'")
    log = event_log if days is None else scan_lookback(event_log, as_of, days, start)
    events = client_events(log, kind).join(package_dimension(application, package_map, as_of), "fid").withColumn(
        "segment", client_segment(F.col("fcategoryid"), F.col("app_name"), store_client, game_client))
    events = events.where(F.col("segment").isNotNull())
    if segments is not None:
        events = events.where(F.col("segment").isin(*segments))
    item = F.col("packageid").cast("string") if keyed_by == "packageid" else F.col("fname")
    return (events.select(F.col("umid").alias("user"), item.alias("item"),
                          F.col("event_tm").alias("ts"), "segment", *(["stat_date"] if keep_day else []))
            .where(F.col("item").isNotNull()))


def install_interactions_by_run(event_log: DataFrame, application: DataFrame, package_map: DataFrame,
                                runs: Sequence[int], days: int = 7, start: int | None = None,
                                store_client: str = STORE_CLIENT, game_client: str = GAME_CLIENT) -> DataFrame:
    """Installs as each of several daily runs sees them: ``(run, user, item, ts, segment)``.

    Every run has its own window of the log, which ends on its day, and that day's snapshots.
    The log is read once; an event is repeated for each run whose window holds its day.
    """
    windows = {run: start if start is not None else shift_stat_date(run, -days) for run in runs}
    dims = reduce(DataFrame.unionByName, [package_dimension(application, package_map, run).withColumn("run", F.lit(run).cast("long")) for run in windows])
    spans = F.array(*[F.struct(F.lit(run).cast("long").alias("run"), F.lit(first).cast("long").alias("first")) for run, first in windows.items()])
    seen = F.filter(spans, lambda w: F.col("stat_date").between(w["first"], w["run"]))
    log = event_log.where(F.col("stat_date").between(min(windows.values()), max(windows)))
    events = client_events(log).withColumn("run", F.explode(seen["run"])).join(dims, ["run", "fid"])
    segment = client_segment(F.col("fcategoryid"), F.col("app_name"), store_client, game_client)
    return (events.select("run", F.col("umid").alias("user"), F.col("packageid").cast("string").alias("item"),
                          F.col("event_tm").alias("ts"), segment.alias("segment")).where(F.col("segment").isNotNull()))

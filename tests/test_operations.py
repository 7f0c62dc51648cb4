"""Sinks, ingestion, persistence, streams and row numbering on small tables built here."""

import os
import tempfile

import pytest

from itemsim.operators.ranking import position_index
from itemsim.operators.vector_store import load_embeddings, save_embeddings
from itemsim.sources import ingest as G
from itemsim.sources.partitions import scan_lookback, shift_stat_date
from itemsim.streaming import streams as ST


def _scratch():
    return tempfile.mkdtemp(prefix="itemsim-op-")


def test_calendar_lookback():
    assert shift_stat_date(20240301, -7) == 20240223
    assert shift_stat_date(20240101, -1) == 20231231


def test_lookback_reads_days_plus_one_partitions(spark):
    df = spark.createDataFrame([(d,) for d in (20240228, 20240229, 20240301, 20240306, 20240307)],
                               "stat_date bigint")
    got = sorted(r[0] for r in scan_lookback(df, 20240306, 7).collect())
    assert got == [20240228, 20240229, 20240301, 20240306]


def test_ingest_splits_every_row_once(spark):
    root = _scratch()
    # Made-up log rows: blanks, a null day and exact repeats.
    raw = spark.createDataFrame([
        ("350000000000011", "1", 1, "2024-06-01 10:00:00", 20240601),
        ("350000000000011", "1", 1, "2024-06-01 10:00:00", 20240601),
        (" ", "2", 1, "2024-06-01 10:00:00", 20240601),
        ("350000000000012", None, 1, "2024-06-02 10:00:00", 20240602),
        ("350000000000013", " 3", 3, "2024-06-02 10:00:00", 20240602),
        ("350000000000014", "4", 1, "2024-06-02 10:00:00", None),
    ], G.ACTION_LOG_SCHEMA)
    raw.write.parquet(f"{root}/raw")
    clean = G.ingest_action_log(spark, f"{root}/raw", f"{root}/out", f"{root}/bad")
    bad = spark.read.parquet(f"{root}/bad")
    assert clean.count() == 3 and bad.count() == 3
    assert clean.schema == G.ACTION_LOG_SCHEMA
    assert bad.where("reason IS NULL").count() == 0
    assert clean.where("pak_id = ' 3'").count() == 1
    # A rerun gives the same table.
    again = G.ingest_action_log(spark, f"{root}/raw", f"{root}/out", f"{root}/bad")
    assert again.count() == 3


def test_ingest_rejects_other_schema(spark):
    root = _scratch()
    spark.createDataFrame([("x", 1)], "imei string, pak_id int").write.parquet(f"{root}/raw")
    with pytest.raises(ValueError, match="declared schema"):
        G.ingest_action_log(spark, f"{root}/raw", f"{root}/out", f"{root}/bad")


def test_vector_store_round_trip(spark):
    root = _scratch()
    vecs = spark.createDataFrame([
        ("a", [1.5, -2.0]), ("a", [1.5, -2.0]), ("b", [0.0, 0.0]), ("c", None), ("d", [1.0]),
        ("e", [1.0, None]),
    ], "pak_id string, vector array<float>")
    meta = save_embeddings(vecs, f"{root}/v", dim=2, quarantine=f"{root}/q")
    assert meta["rows"] == 2 and meta["dim"] == 2
    back = {r["pak_id"]: r["vector"] for r in load_embeddings(spark, f"{root}/v").collect()}
    assert back == {"a": [1.5, -2.0], "b": [0.0, 0.0]}
    assert spark.read.parquet(f"{root}/q").count() == 3


def test_vector_store_rejects_conflicts(spark):
    root = _scratch()
    vecs = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [1.0, 3.0])], "pak_id string, vector array<float>")
    with pytest.raises(ValueError, match="conflicting"):
        save_embeddings(vecs, f"{root}/v", dim=2)


def test_position_index_on_a_hot_group(spark):
    # One group holds most rows; numbering must still be 0..n-1 per group in order.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(8)
    got = position_index(df, ["x"], by=["g"], num_partitions=8).collect()
    for g in ("hot", "cold"):
        mine = sorted((r["x"], r["idx"]) for r in got if r["g"] == g)
        assert [i for _, i in mine] == list(range(len(mine)))
        assert [x for x, _ in mine] == sorted(x for x, _ in mine)


def test_stream_restart_neither_loses_nor_double_counts(spark):
    root = _scratch()
    src = f"{root}/src"
    day = lambda d, n: spark.createDataFrame(
        [("350000000000011", str(i % 3), 1, f"2024-06-0{d} 10:00:0{i % 10}", 20240600 + d) for i in range(n)],
        G.ACTION_LOG_SCHEMA)
    day(1, 5).write.parquet(f"{src}/d1")
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    first = ST.stream_daily_item_counts(spark, f"{src}/*", sink, ckpt)
    assert sum(r["events"] for r in first.collect()) == 5
    day(2, 4).write.parquet(f"{src}/d2")
    # Restart on the same progress folder: only the new file is read.
    second = ST.stream_daily_item_counts(spark, f"{src}/*", sink, ckpt)
    by_day = {}
    for r in second.collect():
        by_day[r["stat_date"]] = by_day.get(r["stat_date"], 0) + r["events"]
    assert by_day == {20240601: 5, 20240602: 4}
    # A third run with nothing new changes nothing.
    third = ST.stream_daily_item_counts(spark, f"{src}/*", sink, ckpt)
    assert sum(r["events"] for r in third.collect()) == 9


def test_lookup_vectors_modes(spark):
    from itemsim.operators.vector_store import lookup_vectors
    items = spark.createDataFrame([("a",), ("b",)], "pak_id string")
    vecs = spark.createDataFrame([("a", [1.0])], "pak_id string, vector array<float>")
    got = {r["pak_id"]: r["vector"] for r in lookup_vectors(items, vecs).collect()}
    assert got == {"a": [1.0], "b": None}
    assert [r["pak_id"] for r in lookup_vectors(items, vecs, on_missing="drop").collect()] == ["a"]
    with pytest.raises(Exception, match="no vector for pak_id b"):
        lookup_vectors(items, vecs, on_missing="raise").collect()


def test_streamed_sequences_equal_batch_sequences(spark):
    from itemsim.operators.interactions import action_interactions
    from itemsim.operators.sequences import build_sequences

    root = _scratch()
    # Made-up catalog and log rows; the second file holds a late row for the same user.
    catalog = spark.createDataFrame([("1", "a", 3, 20240614), ("2", "b", 40, 20240614), ("3", "c", 60, 20240614)],
                                    "pak_id string, app_name string, app_category_id int, stat_date bigint")
    first = spark.createDataFrame([
        ("350000000000011", "1", 1, "2024-06-02 10:00:00", 20240602),
        ("350000000000011", "2", 1, "2024-06-02 09:00:00", 20240602),
        ("350000000000012", "1", 1, "2024-06-02 08:00:00", 20240602),
        ("350000000000012", "3", 1, "2024-06-02 08:00:00", 20240602),
        ("", "1", 1, "2024-06-02 08:00:00", 20240602),
    ], G.ACTION_LOG_SCHEMA)
    second = spark.createDataFrame([
        ("350000000000011", "1", 1, "2024-06-01 23:00:00", 20240603),
        ("350000000000011", "1", 1, "2024-06-01 23:00:00", 20240603),
        ("350000000000013", "2", 3, "2024-06-03 10:00:00", 20240603),
    ], G.ACTION_LOG_SCHEMA)
    first.write.parquet(f"{root}/src/d1")
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    ST.stream_action_sequences(spark, f"{root}/src/*", catalog, 20240614, sink, ckpt)
    second.write.parquet(f"{root}/src/d2")
    got = ST.stream_action_sequences(spark, f"{root}/src/*", catalog, 20240614, sink, ckpt)
    batch = build_sequences(action_interactions(first.unionByName(second), catalog, 20240614,
                                                history_bound=False))
    def as_set(df):
        return sorted((r["segment"], r["user"], tuple(r["items"])) for r in df.collect())
    assert as_set(got) == as_set(batch)
    # Package 2 is a game (category 40); the late rows land before the user's later app event.
    assert as_set(got) == [("app", "350000000000011", ("1", "1", "1")), ("app", "350000000000012", ("1",)),
                           ("game", "350000000000011", ("2",))]


def test_approximate_search_falls_back_to_exact_for_short_items(spark):
    import random

    from itemsim.operators.neighbors import approximate_top_k, top_k_similar

    rng = random.Random(7)
    # Made-up vectors; one cell per item and one probe leave every item short of neighbours.
    rows = [(f"i{j:02d}", [rng.uniform(-1, 1) for _ in range(4)]) for j in range(30)]
    vecs = spark.createDataFrame(rows, "item string, vector array<double>")
    approx = approximate_top_k(vecs, k=5, cells=30, probes=1)
    exact = top_k_similar(vecs, k=5)
    def rows_of(df):
        return sorted((r["item"], r["rank"], r["neighbor"], round(r["score"], 9)) for r in df.collect())

    assert rows_of(approx) == rows_of(exact.select("item", "rank", "neighbor", "score"))


def test_ingest_event_log_quarantines_rows_missing_required_fields(spark):
    root = _scratch()
    # Made-up client events: a null map, a blank user and a blank time are unusable.
    raw = spark.createDataFrame([
        ("u1", "350000000000011", "com.example.market", "install_status", {"status": "1"}, "2024-06-01 10:00:00", 20240601),
        ("u1", "350000000000011", "com.example.market", "install_status", {"status": "1"}, "2024-06-01 10:00:00", 20240601),
        ("u2", None, "com.example.market", "app_open", None, "2024-06-01 10:00:00", 20240601),
        (" ", "350000000000012", "com.example.market", "app_open", {}, "2024-06-01 10:00:00", 20240601),
        ("u3", "350000000000013", "com.example.market", "app_open", {}, "", 20240602),
        ("u4", "000000000000000", "com.example.gamehub", "app_open", {}, "2024-06-02 10:00:00", 20240602),
    ], G.EVENT_LOG_SCHEMA)
    raw.write.parquet(f"{root}/raw")
    clean = G.ingest_event_log(spark, f"{root}/raw", f"{root}/out", f"{root}/bad")
    bad = spark.read.parquet(f"{root}/bad")
    assert clean.count() == 3 and bad.count() == 3
    assert clean.schema == G.EVENT_LOG_SCHEMA
    # Device ids are not judged at ingestion.
    assert clean.where("imei = '000000000000000'").count() == 1


def test_usable_vectors_rules(spark):
    from itemsim.operators.neighbors import usable_vectors
    nan, inf = float("nan"), float("inf")
    rows = [("ok", [1.0, 2.0]), ("ok", [1.0, 2.0]), ("nan", [nan, 1.0]), ("inf", [inf, 1.0]),
            ("nul", [None, 1.0]), ("short", [1.0]), ("none", None), ("two", [1.0, 0.0]), ("two", [0.0, 1.0]),
            ("zero", [0.0, 0.0])]
    df = spark.createDataFrame(rows, "pak_id string, vector array<float>")
    got = {r["pak_id"]: r["vector"] for r in usable_vectors(df, dim=2).collect()}
    assert got == {"ok": [1.0, 2.0], "zero": [0.0, 0.0]}


def test_publishing_jobs_validate_parameters_first(spark):
    from itemsim.plans import behaviour as B

    # Nothing is read before validation, so the folder need not exist.
    missing = os.path.join(_scratch(), "no-such-folder")
    from itemsim import jobs
    with pytest.raises(ValueError):
        jobs.daily_similar_by_install(spark, missing, k=0)
    with pytest.raises(ValueError):
        jobs.daily_similar_by_action(spark, missing, as_of=20241399)
    with pytest.raises(ValueError, match="unknown source"):
        B.scored_similar("outer_nowhere", 20240614)


def test_ingesting_a_corrected_day_replaces_it_in_both_tables(spark):
    root = tempfile.mkdtemp(prefix="ingest-again-")

    def ingest(rows):
        spark.createDataFrame(rows, G.ACTION_LOG_SCHEMA).write.mode("overwrite").parquet(f"{root}/raw")
        clean = G.ingest_action_log(spark, f"{root}/raw", f"{root}/out", f"{root}/bad").count()
        return clean, spark.read.schema(G.ACTION_LOG_SCHEMA).parquet(f"{root}/bad").count()

    good, bad = ("1", "2", 1, "2024-06-01 00:00:00", 20240601), ("\t", "2", 1, "2024-06-01 00:00:00", 20240601)
    assert ingest([good, bad]) == (1, 1)
    assert ingest([good, good]) == (2, 0)
    assert ingest([bad, bad]) == (0, 2)


def test_a_row_whose_missing_day_is_corrected_leaves_the_quarantine(spark):
    root = tempfile.mkdtemp(prefix="ingest-undated-")

    def ingest(source, rows):
        spark.createDataFrame(rows, G.ACTION_LOG_SCHEMA).write.mode("overwrite").parquet(f"{root}/{source}")
        clean = G.ingest_action_log(spark, f"{root}/{source}", f"{root}/out", f"{root}/bad").count()
        return clean, spark.read.parquet(f"{root}/bad").count()

    undated, dated = ("1", "2", 1, "2024-06-01 00:00:00", None), ("1", "2", 1, "2024-06-01 00:00:00", 20240601)
    assert ingest("first", [undated, undated]) == (0, 2)
    assert ingest("second", [undated]) == (0, 3)
    assert ingest("first", [dated, undated]) == (1, 2)
    assert ingest("first", [dated, dated]) == (2, 1)
    assert ingest("first", [dated, dated]) == (2, 1)


def test_score_blocks_take_little_memory_beside_the_vectors():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from itemsim.operators import neighbors

    rows = pd.DataFrame({"_key": [f"i{i}" for i in range(neighbors.MAX_BLOCK_ROWS)]})
    rows["_label"], rows["_vec"] = rows["_key"], list(np.random.default_rng(1).normal(size=(len(rows), 32)))
    score = neighbors._kernel(10, 1, True, 6)
    tracemalloc.start()
    found = score((0,), rows, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 10 * len(rows) and peak < 100e6

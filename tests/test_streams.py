"""All streams: merging partial results, restarts and replayed batches, on made-up log files."""

import random

import pytest

from itemsim.sources.ingest import ACTION_LOG_SCHEMA, EVENT_LOG_SCHEMA
from itemsim.streaming import streams

DAY = 20240614


@pytest.fixture(scope="module")
def tables(spark):
    """Catalog, application and package rows: package n belongs to application n, every third one is a game."""
    numbers = range(6)
    catalog = spark.createDataFrame([(str(n), "x", 40 if n % 3 == 0 else 3, DAY) for n in numbers], "pak_id string, app_name string, app_category_id int, stat_date long")
    application = spark.createDataFrame([(n, "x", 2 if n % 3 == 0 else 1, DAY) for n in numbers], "fid long, fname string, fcategoryid int, stat_date long")
    return catalog, application, spark.createDataFrame([(n, n, 1, DAY) for n in numbers], "appid long, packageid long, fstatus int, stat_date long")


def files(kind):
    """Seven files of log rows with few users, so that all partial results overlap."""
    r = random.Random(3)
    out = []
    for _ in range(7):
        rows = []
        for _ in range(25):
            user, item, day = r.randrange(4), str(r.randrange(6)), DAY - r.randrange(3)
            time = r.choice([f"2024-06-{r.randint(10, 15)} 10:00:{r.randint(10, 59)}", "bad"])
            if kind == "action":
                rows.append((f"d{user}", item, 1, time, day))
            else:
                rows.append((f"u{user}", "123456789012345", "com.example.market", "install_status", {"appid": item, "status": "1", "type": "1"}, time, day))
        out.append(rows)
    return out


STREAMS = {
    "action_sequences": ("action", lambda s, src, t, *at: streams.stream_action_sequences(s, src, t[0], DAY, *at, max_files_per_trigger=1)),
    "install_sequences": ("event", lambda s, src, t, *at: streams.stream_install_sequences(s, src, t[1], t[2], DAY, *at, max_files_per_trigger=1)),
    "item_counts": ("action", lambda s, src, t, *at: streams.stream_daily_item_counts(s, src, *at, max_files_per_trigger=1)),
    "install_counts": ("event", lambda s, src, t, *at: streams.stream_daily_install_counts(s, src, t[1], t[2], DAY, *at, max_files_per_trigger=1)),
    "late_rows": ("action", lambda s, src, t, *at: streams.stream_late_row_counts(s, src, *at, max_files_per_trigger=1)),
}


@pytest.mark.parametrize("name", STREAMS)
def test_merged_and_restarted_streams_equal_one_batch(spark, tables, tmp_path, monkeypatch, name):
    kind, run = STREAMS[name]
    schema = ACTION_LOG_SCHEMA if kind == "action" else EVENT_LOG_SCHEMA
    rows = files(kind)
    spark.createDataFrame(sum(rows, []), schema).coalesce(1).write.parquet(f"{tmp_path}/whole/all")
    want = sorted(map(repr, run(spark, f"{tmp_path}/whole/*", tables, f"{tmp_path}/one", f"{tmp_path}/one-progress").collect()))
    monkeypatch.setattr(streams, "MERGE_AFTER", 2)
    at = f"{tmp_path}/sink", f"{tmp_path}/progress"
    for i, part in enumerate(rows[:4]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_path}/src/{i}")
    run(spark, f"{tmp_path}/src/*", tables, *at)
    # The run stopped after its last batch was written, but before that was noted: it comes again.
    last = max(int(p.name) for p in (tmp_path / "progress" / "commits").iterdir() if p.name.isdigit())
    (tmp_path / "progress" / "commits" / str(last)).unlink()
    (tmp_path / "progress" / "commits" / f".{last}.crc").unlink(missing_ok=True)
    # A merged version without its mark was cut off and does not count.
    spark.createDataFrame([], "segment string").write.parquet(f"{tmp_path}/sink/merged/upto=99")
    (tmp_path / "sink" / "merged" / "upto=99" / "_SUCCESS").unlink()
    for i, part in enumerate(rows[4:]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_path}/src/{4 + i}")
    assert sorted(map(repr, run(spark, f"{tmp_path}/src/*", tables, *at).collect())) == want
    merged, waiting = streams._versions(spark, at[0])
    assert merged > 0 and len(waiting) <= 3
    assert f"{at[0]}/batches/batch_id=0" in streams.superseded(spark, at[0])
    assert not any(f"batch_id={n}" in p for n in waiting for p in streams.superseded(spark, at[0]))

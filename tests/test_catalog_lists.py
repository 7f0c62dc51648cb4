"""Lists by shared keywords, lists for the whole catalog and rebuilt past days, on small made-up tables."""

import datetime
import math
import random
from itertools import combinations

import pytest

from itemsim import jobs
from itemsim.operators.overlap import top_k_overlap
from itemsim.operators.sequences import training_sentences
from itemsim.plans import content


def test_overlap_equals_all_pairs(spark):
    r = random.Random(5)
    words = ["", "Common", "common", *(f"w{i}" for i in range(12))]
    weight = {w: r.choice([-0.5, 0.0, 0.25, 1.5, 2.0]) for w in words}
    docs = []
    for i in range(150):
        own = set(r.sample(words, r.randint(0, 4))) | ({"common"} if i % 2 and i % 3 else set())
        docs.append((f"d{i}", r.choice("ABCDEFGHIJKLMNOPQ") if i % 4 else "A", r.choice([1, 1, 1, 3]), [(w, weight[w]) for w in own]))
    near = {d[0]: [] for d in docs}
    for a, b in combinations(docs, 2):
        both = {w for w, _ in a[3]} & {w for w, _ in b[3]}
        if both and a[1] != b[1]:
            key = (-len(both), -math.copysign(math.floor(abs(s := sum(weight[w] for w in sorted(both))) * 1e6 + 0.5), s))
            near[a[0]] += [(*key, b[1])] * b[2]
            near[b[0]] += [(*key, a[1])] * a[2]
    want = {(d, rank, label, -n) for d, rows in near.items() for rank, (n, _, label) in enumerate(sorted(rows)[:5], 1)}
    table = spark.createDataFrame(docs, "doc string, label string, copies long, words array<struct<word:string,weight:double>>")
    assert {tuple(x) for x in top_k_overlap(table, 5).collect()} == want


def _cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))


def test_full_lists_fall_back_to_descriptions(spark):
    r = random.Random(1)
    members = [("app", f"p{i}") for i in range(12)] + [("game", "p0"), ("game", "p20"), ("game", "p21")]
    vectors = {f"p{i}": [r.gauss(0, 1) for _ in range(4)] for i in range(6)} | {"gone": [1.0] * 4}
    texts = {f"p{i}": [r.gauss(0, 1) for _ in range(4)] for i in range(4, 10)} | {"p20": [1.0, 0.0, 0.0, 0.0]}
    table = {}
    for segment, item in members:
        for source, have in (("behaviour", vectors), ("content", texts)):
            others = [o for s, o in members if s == segment and o != item and o in have]
            if item in have and others and (segment, item) not in table:
                table[segment, item] = (",".join(sorted(others, key=lambda o: (-_cosine(have[item], have[o]), o))[:3]), source)
    want = {(s, i, *table.get((s, i), ("", "none"))) for s, i in members}
    frame = lambda have: spark.createDataFrame(sorted(have.items()), "pak_id string, vector array<double>")
    found = content.full_lists(spark.createDataFrame(members, "segment string, pak_id string"), frame(vectors), frame(texts), 3)
    assert {tuple(x) for x in found.collect()} == want
    assert {s for *_, s in want} == {"behaviour", "content", "none"}


def test_content_vectors_and_missing_keywords(spark):
    docs = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q"), ("d", "r")], "doc string, pak_id string")
    keywords = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), ("c", "z"), ("d", "none")], "doc string, word string")
    vectors = spark.createDataFrame([("x", [1.0, 2.0]), ("y", [0.0, 1.0]), ("z", [-1.0, -2.0])], "word string, vector array<float>")
    assert [tuple(r) for r in content.content_vectors(docs, keywords, vectors, 2).collect()] == [("p", [2.0, 5.0])]
    with pytest.raises(Exception, match="no vector for keyword none"):
        content.content_vectors(docs, keywords, vectors, 2, "fail").collect()


@pytest.mark.parametrize("max_len", [7, 1000])
def test_no_context_pair_is_lost_where_sentences_are_cut(spark, max_len):
    r = random.Random(2)
    events = [("u", r.choice("abcdef"), f"{i:03}", "app") for i in range(60)] + [("u", "rare", f"{i:03}x", "app") for i in (10, 20)] + [("v", "a", "1", "app")]
    rows = training_sentences(spark.createDataFrame(events, "user string, item string, ts string, segment string"), max_len=max_len, min_count=3, window=3).collect()
    kept = [i for u, i, _, _ in sorted(events, key=lambda e: e[2]) if u == "u" and i != "rare"]
    pieces = [x["items"] for x in sorted(rows, key=lambda x: x["chunk"]) if x["user"] == "u"]
    assert pieces[0] + [i for p in pieces[1:] for i in p[3:]] == kept
    assert all(3 < len(p) <= max_len for p in pieces) and [x["items"] for x in rows if x["user"] == "v"] == [["a"]]


@pytest.fixture(scope="module")
def client_tables(spark, tmp_path_factory):
    """Ten days of made-up installs; package n + 100 belongs to application n, which is a game if odd."""
    folder, r = str(tmp_path_factory.mktemp("clients")), random.Random(7)
    days = [int((datetime.date(2024, 5, 28) + datetime.timedelta(d)).strftime("%Y%m%d")) for d in range(10)]
    log = []
    for day in days:
        for user in range(30):
            for app in r.sample(range(12), 4):
                log.append((f"u{user}", "123456789012345", "our.store", "install_status", {"appid": str(app), "status": "1", "type": "1"}, f"{day}-{r.random()}", day))
    # Application 13 is installed on the first day only, so just the first run sees it.
    log += [(f"u{u}", "123456789012345", "our.games", "install_status", {"appid": "13", "status": "1", "type": "1"}, "0", days[0]) for u in range(9)]
    spark.createDataFrame(log, "umid string, imei string, app_name string, event_name string, misc_map map<string,string>, event_tm string, stat_date long").write.parquet(f"{folder}/event_log.parquet")
    apps = [(n, f"n{n}", 1 + n % 2, d) for n in range(14) for d in days[-3:]]
    spark.createDataFrame(apps, "fid long, fname string, fcategoryid int, stat_date long").write.parquet(f"{folder}/application.parquet")
    spark.createDataFrame([(n, n + 100, 1, d) for n, _, _, d in apps], "appid long, packageid long, fstatus int, stat_date long").write.parquet(f"{folder}/package_map.parquet")
    return folder, days


def test_backfill_builds_each_day_from_its_own_window(spark, client_tables):
    folder, days = client_tables
    clients = {"store_client": "our.store", "game_client": "our.games", "k": 3}
    rows = jobs.backfill_install_lists(spark, folder, days[-3:], **clients).collect()
    usual = {str(n + 100) for n in range(12)}
    assert {d: {r["items"] for r in rows if r["stat_date"] == d} for d in days[-3:]} == {days[-3]: usual | {"113"}, days[-2]: usual, days[-1]: usual}
    for r in rows:
        near = r["simitems"].split(",")
        assert len(set(near)) == 3 and r["items"] not in near and {int(n) % 2 for n in near} == {int(r["items"]) % 2}
    # A later run for one day replaces that day alone.
    again = jobs.backfill_install_lists(spark, folder, [days[-2]], **{**clients, "k": 1}).collect()
    table = jobs._table_location(spark, jobs.SERVING_TABLES["install"], folder)[0]
    assert {len(r["simitems"].split(",")) for r in again} == {1}
    counts = {r["stat_date"]: r["count"] for r in spark.table(table).groupBy("stat_date").count().collect()}
    assert counts == {days[-3]: 13, days[-2]: 12, days[-1]: 12}


def test_backfill_checks_its_parameters_before_reading(spark):
    for wrong in ({"run_days": [20241301]}, {"k": 0}, {"start": 20240613, "run_days": [20240612]}, {"store_client": ""}):
        with pytest.raises(ValueError):
            jobs.backfill_install_lists(spark, "no such folder", **wrong)

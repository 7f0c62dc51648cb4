"""Jobs without a fixed answer, checked against brute force in plain Python or by their laws."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from itemsim import jobs
from itemsim.operators import interactions as I
from itemsim.plans import behaviour as B


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


# ---------------------------------------------------------------- brute-force TextRank
def _tokens(text):
    out = []
    for piece in text.split(" "):
        parts = re.sub(r"_+$", "", piece).split("_")
        if len(parts) == 2:
            out.append((parts[0], parts[1]))
    return out


def _textrank(nouns, window=5, d=0.85, rounds=20, tol=1e-4):
    nodes = list(dict.fromkeys(nouns))
    nbr = defaultdict(set)
    for i, a in enumerate(nouns):
        for b in nouns[i + 1:i + window]:
            if a != b:
                nbr[a].add(b)
                nbr[b].add(a)
    s = {w: 1.0 for w in nodes}
    n = len(nodes)
    for _ in range(rounds):
        nxt = {v: (1 - d) / n + d * sum(s[u] / len(nbr[u]) for u in nbr[v]) for v in nodes}
        delta = max(abs(nxt[v] - s[v]) for v in nodes)
        s = nxt
        if delta <= tol:
            break
    return s


def _rank_key(x):
    return math.copysign(math.floor(abs(x) * 1e6 + 0.5), x)


def test_top_keywords_match_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/tagged_text.parquet").where("pos_text IS NOT NULL").collect()
    expected = Counter()
    for r in rows:
        nouns = [w for w, t in _tokens(r["pos_text"]) if t in ("NN", "NNS")]
        if not nouns:
            continue
        s = _textrank(nouns)
        top = sorted(s, key=lambda w: (-_rank_key(s[w]), w))[:4]
        for i, w in enumerate(top, 1):
            expected[(r["pak_id"], i, w, round(s[w], 6))] += 1
    got = Counter((r["pak_id"], r["rank"], r["word"], round(r["score"], 6))
                  for r in jobs.textrank_top_keywords(spark, sf0001).collect())
    assert got == expected


def test_noun_scores_match_brute_force(spark, sf0001):
    expected = Counter()
    for r in spark.read.parquet(f"{sf0001}/tagged_text.parquet").where("pos_text IS NOT NULL").collect():
        nouns = [w for w, t in _tokens(r["pos_text"]) if t in ("NN", "NNS")]
        expected.update((r["pak_id"], w, round(s, 6)) for w, s in (_textrank(nouns) if nouns else {}).items())
    assert Counter((r["pak_id"], r["word"], round(r["score"], 6)) for r in jobs.textrank_noun_scores(spark, sf0001).collect()) == expected


@pytest.mark.parametrize("keywords, weights", [
    (jobs.textrank_idf_keywords, jobs.idf_edge_weights), (jobs.textrank_title_keywords, jobs.position_edge_weights),
    (jobs.textrank_similarity_keywords, jobs.similarity_edge_weights), (jobs.textrank_equal_mix_keywords, jobs.mixed_edge_weights)])
def test_weighted_keywords_follow_the_edge_weights(spark, sf0001, keywords, weights):
    """The weights themselves are compared with SQL; here plain Python ranks the words over them."""
    links = defaultdict(dict)
    repeated = set()
    for r in weights(spark, sf0001).collect():
        if (r["src"], r["dst"]) in links[r["pak_id"]]:
            repeated.add(r["pak_id"])
        links[r["pak_id"]][r["src"], r["dst"]] = r["weight"]
    titles = defaultdict(set)
    if keywords in (jobs.textrank_title_keywords, jobs.textrank_equal_mix_keywords):
        for r in spark.read.parquet(f"{sf0001}/app_catalog.parquet").where("stat_date = 20240614 AND app_name IS NOT NULL").collect():
            titles[r["pak_id"]].update(w for w in r["app_name"].split(" ") if w)
    got = defaultdict(list)
    for r in keywords(spark, sf0001).collect():
        got[r["pak_id"]].append((r["rank"], r["word"], r["score"]))
    checked = 0
    # Items with several descriptions mix their graphs; the others are checked.
    for pak, edges in links.items():
        if pak in repeated or len({rank for rank, _, _ in got[pak]}) < len(got[pak]):
            continue
        nodes = {src for src, _ in edges} | titles[pak]  # a title of one word may be without links
        scores = dict.fromkeys(nodes, 1.0)
        for _ in range(20):
            new = dict.fromkeys(nodes, 0.15 / len(nodes))
            for (src, dst), weight in edges.items():
                new[dst] += 0.85 * scores[src] * weight
            delta, scores = max(abs(new[w] - scores[w]) for w in nodes), new
            if delta <= 1e-4:
                break
        top = sorted(nodes, key=lambda w: (-_rank_key(scores[w]), w))[:4]
        assert [(rank, word) for rank, word, _ in sorted(got[pak])] == list(enumerate(top, 1))
        assert [score for _, _, score in sorted(got[pak])] == pytest.approx([scores[w] for w in top], rel=1e-9, abs=1e-6)
        checked += 1
    assert checked > 10


def test_keyword_vector_sums_add_the_keywords_vectors(spark, sf0001):
    texts = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/tagged_text.parquet").where("pos_text IS NOT NULL").collect():
        texts[r["pak_id"]].add(r["pos_text"])
    kw = jobs.textrank_top_keywords(spark, sf0001).collect()
    wv = {r["word"]: r["vector"] for r in spark.read.parquet(f"{sf0001}/word_vectors.parquet").collect()}
    per_pak = defaultdict(set)
    for r in kw:
        per_pak[r["pak_id"]].add(r["word"])
    sums = jobs.keyword_vector_sums(spark, sf0001).collect()
    assert len(sums) == spark.read.parquet(f"{sf0001}/tagged_text.parquet").where(
        "pos_text IS NOT NULL").count()
    checked = 0
    for r in sums:
        words = per_pak.get(r["pak_id"], set())
        # Apps with two different descriptions mix two keyword sets; check the others.
        if len(texts[r["pak_id"]]) != 1:
            continue
        used = [w for w in words if wv.get(w) is not None and len(wv[w]) == 32
                and all(x is not None for x in wv[w])]
        assert r["n_used"] == len(used)
        want = [sum(float(wv[w][i]) for w in used) for i in range(32)]
        assert r["vector"] == pytest.approx(want, abs=1e-9)
        checked += 1
    assert checked > 0


# ---------------------------------------------------------------- neighbours
def test_approximate_neighbours_recall(spark, sf001):
    exact = defaultdict(set)
    tenth = {}
    for r in jobs.top_k_similar_items(spark, sf001).collect():
        exact[r["item"]].add(r["neighbor"])
        if r["rank"] == 10:
            tenth[r["item"]] = round(r["score"], 6)
    approx = jobs.approx_top_k_similar_items(spark, sf001).collect()
    got = defaultdict(list)
    for r in approx:
        got[r["item"]].append(r)
    recalls = []
    for item, want in exact.items():
        rows = sorted(got.get(item, []), key=lambda r: r["rank"])
        assert rows, item
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] - 1e-12 for a, b in zip(rows, rows[1:]))
        names = [r["neighbor"] for r in rows]
        assert item not in names and len(set(names)) == len(names)
        hit = sum(1 for r in rows if r["neighbor"] in want
                  or (item in tenth and round(r["score"], 6) >= tenth[item]))
        recalls.append(min(hit, len(want)) / len(want))
    assert sum(recalls) / len(recalls) >= 0.9


def test_approximate_neighbours_recall_on_a_large_table(spark):
    import numpy as np

    from itemsim.operators.neighbors import approximate_top_k

    r = np.random.default_rng(11)
    centres = r.normal(size=(400, 32))
    vectors = centres[r.integers(0, 400, 50_000)] + 0.7 * r.normal(size=(50_000, 32))
    table = spark.createDataFrame([(f"i{i}", v) for i, v in enumerate(vectors.tolist())], "item string, vector array<double>")
    asked = range(0, 50_000, 250)
    found = defaultdict(set)
    for row in approximate_top_k(table, 10).where(F.substring("item", 2, 9).cast("int") % 250 == 0).collect():
        found[row["item"]].add(row["neighbor"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for i in asked:
        cosines = unit @ unit[i]
        cosines[i] = -2
        hits += len(found[f"i{i}"] & {f"i{j}" for j in np.argpartition(-cosines, 10)[:10]})
    assert hits / (10 * len(asked)) >= 0.9


def test_scored_rows_format_neighbours(spark, sf001):
    ranked = defaultdict(list)
    for r in jobs.top_k_similar_items(spark, sf001).collect():
        ranked[r["item"]].append(r)
    rows = jobs.publish_scored_from_item_vectors(spark, sf001).collect()
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(len(rows)))
    for r in rows:
        want = "".join(f"{n['neighbor']}:{_fmt(n['score'])}, "
                       for n in sorted(ranked.get(r["app_package"], []), key=lambda n: n["rank"]))
        assert r["sim_apps"] == want
        assert r["stat_date"] == 20240614


def _fmt(x):
    v = math.copysign(math.floor(abs(x) * 1e6 + 0.5), x) / 1e6 + 0.0
    return f"{v:.6f}"


# ---------------------------------------------------------------- approximate counts
def test_approximate_distinct_counts_within_bound(spark, sf001):
    ev = jobs.action_interactions(spark, sf001)
    exact = {(r["segment"], r["item"]): r["n"]
             for r in ev.groupBy("segment", "item").agg(F.countDistinct("user").alias("n")).collect()}
    got = {(r["segment"], r["item"]): r["users"] for r in jobs.approx_distinct_users_per_item(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), k


def test_approximate_items_by_day_and_segment_within_bound(spark, sf001):
    log = spark.read.parquet(f"{sf001}/action_log.parquet")
    events = I.action_interactions(log, spark.read.parquet(f"{sf001}/app_catalog.parquet"), 20240614, 1, history_bound=False, keep_day=True)
    exact = {(r["stat_date"], r["segment"]): r["n"] for r in events.groupBy("stat_date", "segment").agg(F.countDistinct("item").alias("n")).collect()}
    got = {(r["stat_date"], r["segment"]): r["distinct_items"] for r in jobs.approx_distinct_items_by_segment(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


# ---------------------------------------------------------------- embeddings
def test_item_embeddings_cover_the_vocabulary(spark, sf001):
    vocab = jobs.action_interactions(spark, sf001).groupBy("item").count().where("count >= 5")
    vecs = jobs.train_item_embeddings(spark, sf001).collect()
    assert {r["item"] for r in vecs} == {r["item"] for r in vocab.collect()}
    for r in vecs:
        assert len(r["vector"]) == 100
        assert all(math.isfinite(x) for x in r["vector"])
        assert any(x != 0 for x in r["vector"])


def test_segment_embeddings_follow_segment_vocabularies(spark, sf001):
    vocab = {(r["segment"], r["item"]) for r in jobs.item_vocabulary(spark, sf001).collect()}
    got = {(r["segment"], r["item"]) for r in jobs.train_segment_embeddings(spark, sf001).collect()}
    assert got == vocab


def test_daily_action_job_lists_same_segment_vocabulary(spark, sf0001):
    vocab = defaultdict(set)
    for r in jobs.item_vocabulary(spark, sf0001).collect():
        vocab[r["segment"]].add(r["item"])
    rows = jobs.daily_similar_by_action(spark, sf0001).collect()
    assert len(rows) == sum(len(v) for v in vocab.values())
    for r in rows:
        sims = r["simitems"].split(",") if r["simitems"] else []
        segs = [s for s, items in vocab.items() if r["items"] in items]
        assert any(len(sims) == min(10, len(vocab[s]) - 1) and set(sims) <= vocab[s] for s in segs)
        assert r["items"] not in sims and r["stat_date"] == 20240614
    # A rerun for the same day replaces the partition instead of adding to it.
    again = jobs.daily_similar_by_action(spark, sf0001).count()
    assert again == len(rows)


@pytest.mark.parametrize("job, interactions", [
    (jobs.daily_similar_by_install, jobs.install_interactions), (jobs.daily_similar_by_detail_view, jobs.detail_view_interactions)])
def test_daily_client_jobs_list_same_segment_vocabulary(spark, sf001, job, interactions):
    vocab = defaultdict(set)
    for r in interactions(spark, sf001).groupBy("segment", "item").count().where("count >= 5").collect():
        vocab[r["segment"]].add(r["item"])
    rows = job(spark, sf001).collect()
    assert len(rows) == sum(map(len, vocab.values())) > 0
    for r in rows:
        sims = r["simitems"].split(",") if r["simitems"] else []
        assert any(r["items"] in items and len(sims) == min(10, len(items) - 1) and set(sims) < items for items in vocab.values())
        assert r["items"] not in sims and r["stat_date"] == 20240614


@pytest.mark.parametrize("source", ["outer_game", "inner_store", "inner_game"])
def test_scored_jobs_number_names_by_frequency(spark, sf001, source):
    family, rule, segment, what = B.SCORED_SOURCES[source]
    table = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("action_log", "app_catalog", "event_log", "application", "package_map")}
    if family == "action":
        events = I.action_interactions(table["action_log"], table["app_catalog"], 20240614, what, keyed_by="app_name", segment_rule=rule, segments=(segment,))
    else:
        events = I.client_interactions(table["event_log"], table["application"], table["package_map"], 20240614, 7, what, keyed_by="fname", segments=(segment,))
    counts = {r["item"]: r["count"] for r in events.groupBy("item").count().where("count >= 5").collect()}
    rows = sorted(getattr(jobs, f"scored_similar_{source}")(spark, sf001).collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == list(range(len(counts))) and {r["app_package"] for r in rows} == set(counts)
    frequencies = [counts[r["app_package"]] for r in rows]
    assert frequencies == sorted(frequencies, reverse=True)
    for r in rows:
        sims = [p.rsplit(":", 1) for p in r["sim_apps"].split(", ") if p]
        scores = [float(score) for _, score in sims]
        assert len(sims) == min(10, len(counts) - 1) and {name for name, _ in sims} <= set(counts) - {r["app_package"]}
        assert scores == sorted(scores, reverse=True) and all(abs(x) <= 1 for x in scores)


def test_keyword_similar_apps_match_brute_force(spark, sf0001):
    cat = {}
    for r in spark.read.parquet(f"{sf0001}/app_catalog.parquet").where(
            "stat_date = 20240614 AND app_name IS NOT NULL").collect():
        cat.setdefault(r["pak_id"], []).append(r["app_name"])
    wv = {r["word"]: [float(x) for x in r["vector"]]
          for r in spark.read.parquet(f"{sf0001}/word_vectors.parquet").collect()
          if r["vector"] is not None and all(x is not None for x in r["vector"])}
    docs = []
    for r in spark.read.parquet(f"{sf0001}/tagged_text.parquet").where("pos_text IS NOT NULL").collect():
        nouns = [w for w, t in _tokens(r["pos_text"]) if t in ("NN", "NNS")]
        s = _textrank(nouns) if nouns else {}
        top = sorted(s, key=lambda w: (-_rank_key(s[w]), w))[:4]
        vec = [0.0] * 32
        for w in top:
            if w in wv:
                vec = [a + b for a, b in zip(vec, wv[w])]
        for name in cat.get(r["pak_id"], []):
            docs.append((name, vec))
    norms = [math.sqrt(sum(x * x for x in v)) for _, v in docs]
    expected = Counter()
    for i, (name, v) in enumerate(docs):
        if norms[i] == 0:
            expected[(name, "")] += 1
            continue
        cands = []
        for j, (other, u) in enumerate(docs):
            if other == name or norms[j] == 0:
                continue
            cos = sum(a * b for a, b in zip(v, u)) / (norms[i] * norms[j])
            cands.append((-_rank_key(cos), other, cos))
        cands.sort()
        expected[(name, "".join(f"{o}:{_fmt(c)}, " for _, o, c in cands[:10]))] += 1
    got = Counter((r["app_package"], r["sim_apps"])
                  for r in jobs.publish_keyword_similar_from_word_vectors(spark, sf0001).collect())
    assert got == expected


def test_item_embeddings_group_items_of_a_category(spark, sf001):
    import numpy as np

    vecs = {r["item"]: np.asarray(r["vector"], dtype=np.float64)
            for r in jobs.train_item_embeddings(spark, sf001).collect()}
    cat = {r["pak_id"]: r["app_category_id"] for r in spark.read.parquet(f"{sf001}/app_catalog.parquet")
           .where("stat_date = 20240614 AND app_category_id IS NOT NULL").collect()}
    items = [i for i in vecs if i in cat]
    m = np.stack([vecs[i] / np.linalg.norm(vecs[i]) for i in items])
    cos = m @ m.T
    cats = np.asarray([cat[i] for i in items])
    same = cats[:, None] == cats[None, :]
    off = ~np.eye(len(items), dtype=bool)
    assert cos[same & off].mean() > cos[~same].mean()


def test_description_word_embeddings_cover_the_vocabulary(spark, sf0001):
    vocab = jobs.description_vocabulary(spark, sf0001).collect()
    # Brute force: every kept word of every catalog description row, counted with repeats.
    names = Counter(r["pak_id"] for r in spark.read.parquet(f"{sf0001}/app_catalog.parquet")
                    .where("stat_date = 20240614 AND app_name IS NOT NULL").collect())
    counts = Counter()
    for r in spark.read.parquet(f"{sf0001}/tagged_text.parquet").where("pos_text IS NOT NULL").collect():
        for w, _ in _tokens(r["pos_text"]):
            counts[w] += names.get(r["pak_id"], 0)
    kept = {w: c for w, c in counts.items() if c >= 5}
    assert {r["word"]: r["count"] for r in vocab} == kept
    assert sorted(r["idx"] for r in vocab) == list(range(len(kept)))
    vecs = jobs.train_description_word_embeddings(spark, sf0001).collect()
    assert {r["word"] for r in vecs} == set(kept)
    assert all(len(r["vector"]) == 100 and any(x != 0 for x in r["vector"]) for r in vecs)


def test_scored_job_query_limit_keeps_the_most_frequent_names(spark, sf001):
    full = {r["app_package"]: r for r in jobs.scored_similar_outer_store(spark, sf001).collect()}
    top = jobs.scored_similar_outer_store(spark, sf001, query_limit=5).collect()
    assert sorted(r["id"] for r in top) == [0, 1, 2, 3, 4]
    for r in top:
        assert full[r["app_package"]]["id"] == r["id"]
        names = [p.rsplit(":", 1)[0] for p in r["sim_apps"].split(", ") if p]
        assert len(names) == min(10, len(full) - 1) and set(names) <= set(full)

"""Every query against a brute-force statement, an exact round trip or held-out accuracy."""

import collections
import hashlib
import importlib.util
import itertools
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from itemsim.llm import embeddings, pii, quality, queries, token_store

spec = importlib.util.spec_from_file_location("brute", os.path.join(os.path.dirname(__file__), "brute.py"))
brute = importlib.util.module_from_spec(spec)
spec.loader.exec_module(brute)


def same(df, expected, columns=None):
    rows = df.select(*columns).collect() if columns else df.collect()
    assert brute.by_id(rows) == brute.by_id(expected)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_quality_ledger(spark, folder, docs):
    df = queries.quality_ledger(spark, folder)
    same(df, brute.ledger(docs), ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
    for r in df.collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_ablation_counts_what_each_rule_alone_rejects(spark, folder):
    ledgers = quality.add_ledger(spark.read.parquet(f"{folder}/documents.parquet")).select("ledger")
    bits = {name: 1 << i for i, name in enumerate(quality.rules(ledgers["ledger"])) if name in quality.POLICIES["v1"]}
    failed = [r[0] & sum(bits.values()) for r in ledgers.select("ledger.failures").collect()]
    expected = {(name, sum(f & bit > 0 for f in failed), sum(f == bit for f in failed)) for name, bit in bits.items()}
    assert {tuple(r) for r in quality.ablation(ledgers).collect()} == expected
    assert sum(n for _, _, n in expected) > 0


def test_shared_lines(spark, folder, docs):
    same(queries.unshared_lines(spark, folder), brute.unshared_lines(docs))


def test_near_duplicate_documents(spark, folder, docs):
    same(queries.near_duplicate_documents(spark, folder), brute.near_duplicates(docs))


def test_near_duplicates_in_blocks(spark, folder, docs, monkeypatch):
    from itemsim.llm import jaccard

    monkeypatch.setattr(jaccard, "BLOCK_GRAMS", 300)
    same(jaccard.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")), brute.near_duplicates(docs, 5, 80))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    from itemsim.llm import jaccard

    a, b, c, d = (" ".join(f"{name}{i}" for i in range(100)) for name in "abcd")
    rows = [(None, a, 5), (None, a, 5), (None, b, 9), (5, f"{a} end", 5), (9, f"{b} end", 9), (20, c, 15), (20, d, 16), (15, f"{c} end", 15), (16, f"{d} end", 16), (None, "x y z", 30), (30, "x y z", 30)]
    found = jaccard.near_duplicates(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    assert collections.Counter((r.doc_id, r.component_id) for r in found.collect()) == collections.Counter((i, least) for i, _, least in rows)


def test_filter_passes_every_key_and_few_others(spark):
    from itemsim.llm.graphs import passing

    keys = spark.range(0, 20_000, 7).selectExpr("id - 5000 as id")
    found = passing(spark.range(-5000, 15_000), keys, "id").where("passes").collect()
    wanted = {r.id for r in keys.collect()}
    assert wanted <= {r.id for r in found} and len(found) < len(wanted) + 20


def test_similar_embeddings(spark, folder):
    same(queries.similar_embeddings(spark, folder), brute.similar_vectors(pq.read_table(f"{folder}/embeddings.parquet").to_pylist()))


def test_similar_embeddings_in_blocks(spark, folder, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    same(queries.similar_embeddings(spark, folder), brute.similar_vectors(pq.read_table(f"{folder}/embeddings.parquet").to_pylist()))


def test_embeddings_are_compared_without_copies_on_disk(spark):
    classes = spark.createDataFrame([(i, 1, [1.0, float(i)]) for i in range(100)], "code long, n long, vector array<float>")
    plan = embeddings._links(classes, 100, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_url_rules(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    same(queries.judged_urls(spark, folder), [(p["page_id"], *brute.url_rule(p["url"], queries.URL_RULES)) for p in pages])


def test_personal_data(spark, folder, docs):
    expected = []
    for d in docs:
        spans = brute.base_spans(d["text"])
        n = collections.Counter(s[0] for s in spans)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        expected.append((d["doc_id"], n["email"], n["ip"], n["card"], n["phone"], hashlib.sha256(joined.encode()).hexdigest()))
    same(queries.personal_data(spark, folder), expected, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"])


def test_personal_data_of_every_kind_is_learnt_from_few_formats(spark):
    # Made-up personal data, and a number that only looks like it.
    texts = ["mail a.b@example.com now", "from 10.0.0.1 now", "card 4111 1111 1111 1111 now", "call +1 555 010 0199 now", *["paid 2024 1000 2000 now"] * 6]
    docs = spark.createDataFrame([(i, texts[i % 10]) for i in range(6000)], "doc_id long, text string")
    assert set(pii.train(docs)[1]) == set(pii.KINDS)


def test_personal_data_is_learnt_from_every_span(spark):
    # Made-up card numbers; each could be a card or a phone number, and one in ten has the right check digit of a card.
    docs = spark.range(40_000).selectExpr("id as doc_id", "if(id % 10 = 0, 'card 4111 1111 1111 1111 now', 'paid 2024 1000 2000 now') as text")
    assert pii.train(docs)[0].start == pytest.approx(np.log(1 / 19), abs=0.05)


def test_redacted_texts_name_the_kinds(spark):
    # Made-up spans; those of the last text overlap.
    rows = [("é a@b.org, 1.2.3.4", [("ip", 11, 18, True), ("email", 2, 9, True)]), ("none", []), (None, []), ("", []), ("x 12345678 y", [("card", 2, 8, True), ("phone", 4, 10, False)])]
    found = spark.createDataFrame(rows, "text string, personal_data array<struct<kind:string,start:bigint,end:bigint,sure:boolean>>")
    assert [r.text for r in pii.redact(found).collect()] == ["é [email], [ip]", "none", None, "", "x [card] y"]


def test_training_bound_leaves_little_to_sort():
    for sizes in ([5], [10, 20], [1_000_000, 3], [50_000, 400, 9_000_000, 12_000]):
        bound = pii.enough_below(sizes, 20_000)
        below = sum(min(size, bound) for size in sizes)
        assert below == pytest.approx(min(sum(sizes), 22_100))


def test_token_store(spark, folder, docs):
    ordered = sorted(docs, key=lambda d: d["doc_id"])
    ids, at, expected = brute.tokens(ordered, tokenizer("word_bpe_49k.json")), 0, []
    for d, i in zip(ordered, ids):
        expected.append((d["doc_id"], at, len(i), brute.crc(i)))
        at += len(i)
    same(queries.stored_tokens(spark, folder), expected)


def test_single_documents_of_a_token_store(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = token_store.write(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    every = {r.doc_id: r for r in token_store.read(spark, path).collect()}
    assert {r.doc_id: r for r in token_store.read(spark, path, [5, 40]).collect()} == {i: every[i] for i in (5, 40)}


def test_packed_documents(spark, folder, docs):
    rows, expected, total = queries.packed_documents(spark, folder).collect(), [], 0
    for d, ids in zip(docs, brute.tokens(docs, tokenizer("byte_bpe_50k.json"))):
        total += len(ids)
        bounds = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [(d["doc_id"], k, a, b - a, brute.crc(ids[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    assert brute.by_id((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == brute.by_id(expected)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * total / 1024 + 1


def test_mixed_sources(spark, folder, docs):
    rows = queries.mixed_sources(spark, folder).collect()
    assert brute.by_id((r.doc_id, r["size"]) for r in rows) == brute.by_id((d["doc_id"], len(brute.words(d["text"]))) for d in docs)
    assert brute.by_id(rows) == brute.by_id(queries.mixed_sources(spark, folder).collect())
    source, taken, target = {d["doc_id"]: d["source"] for d in docs}, collections.Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    for s, t in target.items():
        assert taken[s] == pytest.approx(t, rel=0.1)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    label = {r["doc_id"]: r["toxic"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    n = collections.Counter((label[r.doc_id], r.predicted) for r in queries.toxicity_scores(spark, folder).where("held_out").collect() if r.doc_id in label)
    assert n[1, 1] > 0.8 * (n[1, 1] + n[1, 0]) and n[1, 1] > 0.9 * (n[1, 1] + n[0, 1])


def test_every_term_with_evidence_is_in_the_lexicon(spark):
    from itemsim.llm import toxicity

    # Made-up terms, all in each toxic document.
    terms = {"".join(t) for t in itertools.product("abcdefgh", repeat=3)}
    rows = [(i, " ".join(terms) if i % 10 == 0 else "plain words", int(i % 10 == 0)) for i in range(400)]
    assert set(toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).terms) == terms


@pytest.mark.parametrize("name", ["mixed_sources", "packed_documents", "stored_tokens", "personal_data", "unshared_lines", "quality_ledger", "judged_urls", "similar_embeddings", "toxicity_scores", "near_duplicate_documents", "secrets"])
def test_empty_tables(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).count() == 0


def test_packing_needs_no_more_sequences_than_best_fit():
    from itemsim.llm import packing

    r = random.Random(3)
    counts = np.zeros(1025, np.int64)
    for _ in range(4000):
        counts[min(1024, int(r.lognormvariate(5, 1.2)) + 1)] += 1
    for times in (1, 1000):
        plan, best_fit = packing.plan_places(counts * times), packing.deal(counts * times, [])
        assert np.array_equal(np.bincount(plan["length"], plan["n"], 1025), counts * times)
        assert (plan["sequence"] + plan["n"]).max() <= (best_fit["sequence"] + best_fit["n"]).max()


def test_long_hosts_and_many_lines_end_soon(spark, tmp_path):
    """A host of 50,000 labels, and texts of 20,000 different lines that all are dropped; work grows in proportion to both."""
    host = "a." * 50_000 + "net"
    spark.createDataFrame([(1, f"http://{host}/x")], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.judged_urls(spark, str(tmp_path)).select("rule", "verdict").collect() == [("net/", "block")]
    text = "\n".join(f"a line that is long enough {i}" for i in range(20_000))
    spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.doc_id, r.n_lines, r.n_dropped) for r in queries.unshared_lines(spark, str(tmp_path)).collect()} == {(0, 20_000, 20_000), (1, 20_000, 20_000), (2, 20_000, 0)}

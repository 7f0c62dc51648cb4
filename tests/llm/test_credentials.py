"""Secret scanning; all credentials here are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from itemsim.llm import credentials, queries


def naive(text):
    """The strict patterns as they are described, one match at a time."""
    name = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in name.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def texts():
    r = random.Random(4)
    words = ["the", "Token", "value", "of", "é", "order", "key", "=", "page", "12", "2024-05-01", "+1 555 0100", "mail7@example.com", "v1.2.3", "iPhone"]
    out = []
    for i in range(600):
        text = r.choices(words, k=r.randint(5, 40))
        secret = "".join(r.choices("0123456789abcdef", k=40))
        if i % 3 == 0:
            text.insert(r.randrange(len(text)), r.choice([f'token = "{secret}"', f"PASSWORD:{secret[:11]}", f"api_key='{secret[:14]}Z/x-9'", f"AKIA{secret[:16].upper()}", secret]))
        out.append(" ".join(text))
    return out + [None, "", "AKIA", "token==aaaaaaaaaaaaaa", "token=a.secret: bbbbbbbbbbbbbbbb", "ſecret = abcdefghijklmnop", "x1" * 100_000, "secret=abcdefghijkl " * 3000]


def test_sure_spans_and_query(spark, tmp_path):
    every = texts()
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(every)] + [(None, every[0], "x")], "doc_id long, text string, secrets string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(every) + 1
    for r in rows:
        want = naive(every[r.doc_id or 0] or "")
        joined = [f"{kind}:{a}:{b}" for kind, a, b in want]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in want) for k in credentials.KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("other")] == joined


def test_field_finds_secrets_that_the_patterns_miss(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    chain = credentials.train(credentials.scan(docs))
    new = ['the token = "4D44C79E8BF7C55759C4958DD60ED83D2EF8CD4E" of order', "no secret here, but version 1.2.3 of 2024-05-01 and mail7@example.com"]
    found = credentials.tag(credentials.scan(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")), chain).orderBy("doc_id").collect()
    assert [s.kind for s in found[0].secrets] == ["assign"] and found[1].secrets == []
    text = 'page token => "f3ef4d6b2755-A36D7D9C25BD" of'
    other = credentials.tag(credentials.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")), chain).first().secrets
    assert {s.kind for s in other} == {"other"}
    assert (min(s.start for s in other), max(s.end for s in other)) == (text.index("f3ef"), text.index('" of'))


def test_every_token_of_every_text_is_tagged(spark, monkeypatch):
    """A field that takes each token for a secret returns them all, short and plain ones included."""
    chain = credentials.Chain.untrained()
    chain.moves[:, credentials.BEGIN] = 1
    every = ["an ordinary word, é_1!", None, "  x\u2003y\n", "", "a" * 20 + " hidden", "-"]
    docs = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string").coalesce(1)
    want = [[m.span() for m in re.finditer(r"\w+|[^\w\s]", t or "")] for t in every]
    for size in (1 << 19, 3):
        monkeypatch.setattr(credentials, "CHARACTERS_AT_ONCE", size)
        monkeypatch.setattr(credentials, "TOKENS_AT_ONCE", size)
        found = [credentials._tagged(some, chain) for some in credentials._together(pa.array(every))]
        assert [[(s["start"], s["end"]) for s in spans] for some in found for spans in some] == want
    assert [[(s.start, s.end) for s in r.secrets] for r in credentials.tag(docs, chain).orderBy("doc_id").collect()] == want


def test_decoding_equals_the_best_of_all_tag_sequences():
    r = np.random.default_rng(1)
    chain = credentials.Chain.untrained()
    chain.weights[:] = r.normal(size=chain.weights.shape)
    chain.moves += r.normal(size=(4, 3))
    sizes = [3, 1, 5, 0, 4, 5]
    bounds = np.cumsum([0, *sizes])
    features = r.integers(0, credentials.WEIGHTS, (bounds[-1], 4))
    tags = chain.decode(features, bounds)
    for low, high in itertools.pairwise(bounds):
        scores = chain.weights[features[low:high]].sum(1)
        best = max(itertools.product(range(3), repeat=high - low), key=lambda y: sum(scores[i, t] + chain.moves[y[i - 1] if i else 3, t] for i, t in enumerate(y)))
        assert tuple(tags[low:high]) == best


def test_training_raises_the_likelihood_to_its_optimum():
    """Two sequences of one token with the same features, tagged differently: both tags come to one half."""
    chain = credentials.Chain.untrained().fit(np.array([[1, 2], [1, 2]]), np.array([0, 1, 2]), np.array([0, 1]), rounds=300, decay=0)
    scores = chain.weights[[1, 2]].sum(0) + chain.moves[3]
    p = np.exp(scores - np.logaddexp.reduce(scores))
    assert abs(p[0] - 0.5) < 0.02 and p[2] == 0

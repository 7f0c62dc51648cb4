"""Small tables made up for the tests, odd rows included."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

PASSAGE = "This shared line appears in several documents of the set"


def documents() -> list[dict]:
    """Random prose, copies, near copies, shared lines, repeated phrases, made-up personal data, and odd texts."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdefghijklmnopé", k=r.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(60, 300))) for _ in range(60)]
    texts += [texts[i % 7] for i in range(20)]
    for i in range(30):
        words = texts[i].split()
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{t[:200]}\n  {PASSAGE.upper() if i % 2 else PASSAGE}\t\n{t[200:300]}" for i, t in enumerate(texts[:9])]
    texts += ["ab cd ef " * 400, "one line again\n" * 5, "## | $$ " * 60, "\n\n", "  \t ", "", None, None, "word", "Two words", "x" * 50_000]
    # Made-up personal data.
    texts += ["mail a.b@example.com_c@d.example.org or call +1 (555) 010-0199 now", "from 10.0.0.1 and 300.1.1.1.1 card 4111 1111 1111 1111 not 4111111111111112"]
    texts += ["don't  stop\r\n\nnow <|endoftext|> 123 café é", "trailing space \n"]
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": None if i % 11 == 0 else f"s{i % 4}", "n_chars": len(t or "")} for i, t in enumerate(texts)]
    return rows + [dict(rows[3]), dict(rows[70])]


def vectors() -> list[dict]:
    """Clusters around a few directions, copies, and unusable vectors."""
    r = np.random.default_rng(3)
    centres = r.normal(size=(8, 16))
    rows = [(centres[i % 8] + r.normal(size=16) * (0.1 + 0.4 * (i % 3))).astype("f4").tolist() for i in range(300)]
    rows += rows[:5] * 3 + [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    return [{"vec_id": i, "embedding": v, "label": 0} for i, v in enumerate(rows)]


@pytest.fixture(scope="session")
def docs():
    return documents()


@pytest.fixture(scope="session")
def folder(tmp_path_factory, docs):
    path = tmp_path_factory.mktemp("tables")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int64())])
    pq.write_table(pa.Table.from_pylist(docs, schema), path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(vectors(), pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())), ("label", pa.int32())])), path / "embeddings.parquet")
    urls = ["http://a.net/x", "https://example.net/en/1?q", "http://example.net", "http://EXAMPLE.com/de/", "http://badexample.com/de/", "x.org/fr/", "http://m.org/fr/#a", "", None, "http://://a.net/"]
    pq.write_table(pa.Table.from_pylist([{"page_id": i, "url": u, "html": ""} for i, u in enumerate(urls)], pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())])), path / "pages.parquet")
    return str(path)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, folder):
    """The same tables without rows."""
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages"):
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet").slice(0, 0), path / f"{name}.parquet")
    pq.write_table(pa.table({"doc_id": pa.array([], pa.int64()), "toxic": pa.array([], pa.int32())}), path / "labels.parquet")
    return str(path)

"""TextRank scores on small hand-made graphs (values worked out by hand)."""

import pytest

from itemsim.operators import textrank as R


def _scores(spark, sentences, title=None, window=5, mix=None, max_iter=20, idf=None, vectors=None):
    rows = [("d1", sentences, title or [])]
    docs = spark.createDataFrame(rows, "doc string, sents array<array<string>>, title array<string>")
    idf_df = None if idf is None else spark.createDataFrame(list(idf.items()), "word string, idf double")
    vec_df = None if vectors is None else spark.createDataFrame(
        [(w, [float(x) for x in v]) for w, v in vectors.items()], "word string, vector array<double>")
    out = R.textrank(docs, mix or {"u": 1}, idf_df, vec_df, max_iter=max_iter, window=window, tokens="sents",
                     title="title" if title else None)
    return {r["word"]: r["score"] for r in out.collect()}


IDF = {"a": 1.0, "b": 2.0, "c": 3.0}
VEC = {"a": (1, 0), "b": (0.6, 0.8), "c": (0, 1)}


@pytest.mark.parametrize("sentences,title,window,mix,max_iter,expected", [
    ([], None, 5, {"u": 1}, 20, {}),
    ([["a"]], None, 5, {"u": 1}, 20, {"a": 0.15}),
    ([["a", "b"]], None, 5, {"u": 1}, 20, {"a": 0.519380, "b": 0.519380}),
    ([["a", "b", "c"]], None, 2, {"u": 1}, 1, {"a": 0.475, "b": 1.75, "c": 0.475}),
    ([["a", "b", "c"]], None, 2, {"u": 1}, 20, {"a": 0.285565, "b": 0.506390, "c": 0.285565}),
    ([["a", "b", "c"]], ["a"], 2, {"p": 1}, 20, {"a": 0.478299, "b": 0.506390, "c": 0.092830}),
    ([["a", "b", "c"]], None, 2, {"i": 1}, 20, {"a": 0.167782, "b": 0.506390, "c": 0.403347}),
    ([["a", "b", "c"]], None, 2, {"s": 1}, 20, {"a": 0.093736, "b": 0.171541, "c": 0.108315}),
    ([["a", "b", "c"]], ["a"], 2, {"u": 1, "p": 1, "i": 1, "s": 1}, 20,
     {"a": 0.196846, "b": 0.341341, "c": 0.180492}),
    ([["a", "b"], ["c", "d"]], ["a", "z"], 2, {"u": 1}, 20,
     {"a": 0.319338, "b": 0.186843, "z": 0.186843, "c": 0.231008, "d": 0.231008}),
    ([["a", "b", "c", "d", "e", "f", "g"]], None, 5, {"u": 1}, 20,
     {"a": 0.140635, "g": 0.140635, "b": 0.171489, "f": 0.171489, "c": 0.202770,
      "d": 0.202770, "e": 0.202770}),
])
def test_textrank_fixtures(spark, sentences, title, window, mix, max_iter, expected):
    got = _scores(spark, sentences, title, window, mix, max_iter, IDF, VEC)
    assert set(got) == set(expected)
    for w, v in expected.items():
        assert got[w] == pytest.approx(v, abs=1e-6), w


def test_top_keywords_ties_by_word(spark):
    scores = spark.createDataFrame(
        [("d", w, s) for w, s in [("a", 0.140635), ("g", 0.140635), ("b", 0.171489), ("f", 0.171489),
                                  ("c", 0.20277), ("d", 0.20277), ("e", 0.20277)]],
        "doc string, word string, score double")
    top = R.top_keywords(scores, 4).orderBy("rank").collect()
    assert [r["word"] for r in top] == ["c", "d", "e", "b"]


def test_mix_normalisation():
    assert R.normalise_mix({"u": 10}) == {"u": 1.0}
    assert R.normalise_mix({"u": 1, "p": 3, "s": 0, "i": -1}) == {"u": 0.25, "p": 0.75}
    with pytest.raises(ValueError):
        R.normalise_mix({"u": 0})


def test_documents_keep_their_words_when_worked_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(R, "TOKENS_AT_ONCE", 7)
    docs = spark.createDataFrame([(i, [f"a{i}", f"b{i}"] * (i % 4)) for i in range(40)], "doc int, nouns array<string>").coalesce(1)
    found = {(r.doc, r.word) for r in R.textrank(docs, {"u": 1}).collect()}
    assert found == {(i, f"{name}{i}") for i in range(40) if i % 4 for name in "ab"}

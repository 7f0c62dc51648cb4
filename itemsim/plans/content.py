"""Content-based similar apps: descriptions -> TextRank keywords -> summed keyword vectors -> top-k.

Steps (all distributed):

1. :func:`description_documents`: distinct descriptions (optionally with the
   catalog display name as label and title) and their nouns.
2. :func:`keyword_table`: TextRank scores and the top keywords per document.
3. :func:`keyword_vector_sums`: element-wise sum of the keywords' word vectors.
4. :func:`similar_by_keywords`: ``k`` most similar documents with a different
   label, in the scored text format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.formats import format_id_list
from itemsim.functions.vectors import has_only_finite, vector_add
from itemsim.operators import text as X
from itemsim.operators import textrank as R
from itemsim.operators.embedding import TrainerSettings, train_embeddings
from itemsim.operators.neighbors import neighbor_lists, top_k_similar, usable_vectors
from itemsim.operators.overlap import top_k_overlap
from itemsim.plans.publish import scored_rows
from itemsim.session import checkpoint_root

WORD_DIM = 32
LONGEST_DESCRIPTION = 1 << 24


def description_documents(tagged_text: DataFrame, catalog: DataFrame | None = None,
                          as_of: int | None = None, with_title: bool = False) -> DataFrame:
    """Distinct documents with their ``nouns`` and, if asked for, the ``title`` words of the display name."""
    docs = X.extract_nouns(X.text_documents(tagged_text, catalog, as_of))
    return docs.withColumn("title", X.title_words(F.col("app_name"))) if with_title else docs


def _title(docs: DataFrame) -> str | None:
    return "title" if "title" in docs.columns else None


def weighted_graph(docs: DataFrame, mix: Mapping[str, float], idf: DataFrame | None = None,
                   vectors: DataFrame | None = None, window: int = 5) -> DataFrame:
    """Edge table of the documents weighted by ``mix``."""
    return R.weighted_edges(docs, mix, idf, vectors, window=window, title=_title(docs))


def keyword_scores(docs: DataFrame, mix: Mapping[str, float] | None = None, top_n: int | None = None,
                   carry: Sequence[str] = (), **kwargs) -> DataFrame:
    """TextRank score of every node of every document: ``(doc, carry..., word, score, rank)``.

    With ``top_n`` only each document's best ``top_n`` words.
    """
    return R.textrank(docs, mix or {"u": 1.0}, top_n=top_n, carry=carry, title=_title(docs), **kwargs)


def keyword_table(docs: DataFrame, top_n: int = R.TOP_N, carry: Sequence[str] = (), **kwargs) -> DataFrame:
    """Top ``top_n`` keywords per document: ``(doc, carry..., rank, word, score)``."""
    out = keyword_scores(docs, top_n=top_n, carry=carry, **kwargs)
    return out.select("doc", *carry, "rank", "word", "score")


def word_vector_table(word_vectors: DataFrame, dim: int | None = WORD_DIM) -> DataFrame:
    """Usable word vectors ``(word, vector)``: one distinct valid vector per word."""
    return usable_vectors(word_vectors, key="word", dim=dim)


def keyword_vector_sums(docs: DataFrame, keywords: DataFrame, vectors: DataFrame,
                        dim: int = WORD_DIM, missing: str = "skip") -> DataFrame:
    """``(doc, vector array<double>, n_used)``: sum of the keywords' vectors per document.

    Keywords without a vector are skipped, or end the job with ``missing='fail'``; a document with none
    gets the zero vector.  At most ``top_n`` vectors are gathered per document.
    """
    if missing not in ("skip", "fail"):
        raise ValueError("missing must be 'skip' or 'fail'")
    found = keywords.join(vectors.select("word", "vector"), "word", "inner" if missing == "skip" else "left")
    if missing == "fail":
        error = F.raise_error(F.concat(F.lit("no vector for keyword "), "word"))
        found = found.withColumn("vector", F.when(F.col("vector").isNull(), error.cast(vectors.schema["vector"].dataType)).otherwise(F.col("vector")))
    zero = F.array_repeat(F.lit(0.0), int(dim))
    sums = found.groupBy("doc").agg(
        F.aggregate(F.collect_list("vector"), zero, lambda acc, v: vector_add(acc, v)).alias("vector"),
        F.count(F.lit(1)).cast("int").alias("n_used"))
    return (docs.select("doc").join(sums, "doc", "left")
            .select("doc", F.coalesce(F.col("vector"), zero).alias("vector"),
                    F.coalesce(F.col("n_used"), F.lit(0)).alias("n_used")))


def description_sentences(tagged_text: DataFrame, catalog: DataFrame, as_of: int) -> DataFrame:
    """Every kept word of every catalog description, one array per document (repeats expanded)."""
    docs = X.parse_tagged_text(X.text_documents(tagged_text, catalog, as_of))
    docs = X.expand_copies(docs.select("doc", "words", "copies"))
    return docs.select("doc", F.col("words").alias("items"))


def train_description_vectors(tagged_text: DataFrame, catalog: DataFrame, as_of: int,
                              settings: TrainerSettings = TrainerSettings()) -> DataFrame:
    """Word embeddings trained on all description words: ``(word, vector)``.

    Descriptions are not cut at the trainer's sentence length, so that words on both sides of a cut still meet.
    """
    sentences = description_sentences(tagged_text, catalog, as_of)
    settings = replace(settings, max_sentence_length=LONGEST_DESCRIPTION)
    return train_embeddings(sentences, settings, order=("doc",), name="word",
                            what="description words")


def similar_by_keywords(tagged_text: DataFrame, catalog: DataFrame, as_of: int, k: int = 10,
                        word_vectors: DataFrame | None = None, word_dim: int = WORD_DIM,
                        settings: TrainerSettings = TrainerSettings(), window: int = 5,
                        top_n: int = R.TOP_N, digits: int = 6, numbered: bool = True,
                        missing: str = "skip") -> DataFrame:
    """Content job: scored rows ``(id, app_package, sim_apps, stat_date)`` per document.

    ``word_vectors`` supplies the embedding, of which vectors of ``word_dim``
    components count; without it one is trained on all
    description words with ``settings``.  Neighbours must carry a different
    display name; a document without usable keywords has no neighbours and is
    nobody's neighbour.  ``missing`` is as in :func:`keyword_vector_sums`.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    docs = description_documents(tagged_text, catalog, as_of).persist()
    if word_vectors is None:
        vectors = train_description_vectors(tagged_text, catalog, as_of, settings)
        dim = settings.vector_size
    else:
        vectors, dim = word_vector_table(word_vectors, word_dim), word_dim
    inst, ranked = similar_documents(docs, keyword_table(docs, top_n, window=window).select("doc", "word"), vectors, k, dim, missing)
    items = inst.select(F.col("key").alias("item"), F.col("app_name").alias("label"))
    out = scored_rows(items, ranked, None, as_of if numbered else None, digits)
    return out if numbered else out.select("app_package", "sim_apps")


def similar_documents(docs: DataFrame, keywords: DataFrame, vectors: DataFrame, k: int, dim: int,
                      missing: str = "skip") -> tuple[DataFrame, DataFrame]:
    """Documents by their summed keyword vectors: one row for each copy, ``(key, doc, app_name, vector)``,
    and the ``k`` most similar ones with another display name, as ``top_k_similar`` returns them."""
    sums = keyword_vector_sums(docs, keywords, vectors, dim, missing)
    inst = (docs.select("doc", "app_name", "copies")
            .withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .withColumn("key", F.concat_ws("#", "doc", F.col("_c").cast("string")))
            .join(sums, "doc"))
    return inst, top_k_similar(inst.select("key", "app_name", "vector"), k=k, key="key", label="app_name")


def overlapping_documents(docs: DataFrame, keywords: DataFrame, idf: DataFrame, vectors: DataFrame, k: int = 10,
                          dim: int = WORD_DIM) -> DataFrame:
    """Neighbours by shared keywords, and how many of their names the vector recipe finds as well.

    One row for each document: ``app_package`` (its display name), ``sim_apps`` (``'name:shared, '`` for each
    neighbour in order) and ``agreeing``.
    """
    weighed = keywords.join(idf.select("word", F.col("idf").alias("weight")), "word")
    words = weighed.groupBy("doc").agg(F.collect_list(F.struct("word", "weight")).alias("words"))
    near = top_k_overlap(docs.select("doc", F.col("app_name").alias("label"), "copies").join(words, "doc"), k)
    near = near.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor", "shared"))).alias("near"))
    inst, ranked = similar_documents(docs, keywords, vectors, k, dim)
    # Copies of a document have the same neighbours' names; the first stands for all.
    by_vector = (ranked.join(inst.where(F.col("_c") == 1).select(F.col("key").alias("item"), "doc"), "item")
                 .groupBy("doc").agg(F.collect_set("neighbor").alias("similar")))
    text = F.array_join(F.transform("near", lambda n: F.concat(n["neighbor"], F.lit(":"), n["shared"].cast("string"), F.lit(", "))), "")
    rows = docs.select("doc", "app_name", "copies").join(near, "doc", "left").join(by_vector, "doc", "left")
    return X.expand_copies(rows).select(F.col("app_name").alias("app_package"), F.coalesce(text, F.lit("")).alias("sim_apps"),
                                        F.coalesce(F.size(F.array_intersect("near.neighbor", "similar")), F.lit(0)).alias("agreeing"))


def content_vectors(docs: DataFrame, keywords: DataFrame, vectors: DataFrame, dim: int = WORD_DIM, missing: str = "skip") -> DataFrame:
    """``(pak_id, vector)``: the sum over a package's different descriptions; without those that are zero or not finite."""
    sums = keyword_vector_sums(docs, keywords, vectors, dim, missing).join(docs.select("doc", "pak_id"), "doc")
    whole = F.array(*[F.sum(F.col("vector")[i]) for i in range(dim)])
    summed = sums.groupBy("pak_id").agg(whole.alias("vector"))
    return summed.where(has_only_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))


def full_lists(members: DataFrame, vectors: DataFrame, content: DataFrame, k: int = 10) -> DataFrame:
    """``(segment, items, simitems, source)`` for every ``(segment, pak_id)`` of ``members``.

    The list comes from the item ``vectors`` if the item has neighbours there (``behaviour``), else from
    the ``content`` vectors (``content``); otherwise it is empty (``none``).  Only items without the first are searched for the second.
    """
    def lists(table: DataFrame, name: str, of: DataFrame | None = None) -> DataFrame:
        inside = table.join(members, "pak_id")
        ranked = top_k_similar(inside if of is None else inside.join(of, ["segment", "pak_id"], "left_anti"), None if of is None else inside, k=k, by=("segment",), key="pak_id")
        return neighbor_lists(ranked, ("segment",)).select("segment", F.col("item").alias("pak_id"), F.col("neighbors.neighbor").alias(name))

    checkpoint_root(members.sparkSession)
    behaviour = lists(vectors, "behaviour").checkpoint()
    rows = (members.join(behaviour, ["segment", "pak_id"], "left")
            .join(lists(content, "content", behaviour.select("segment", "pak_id")), ["segment", "pak_id"], "left"))
    source = F.when(F.col("behaviour").isNotNull(), "behaviour").when(F.col("content").isNotNull(), "content").otherwise("none")
    return rows.select("segment", F.col("pak_id").alias("items"), format_id_list(F.coalesce("behaviour", "content")).alias("simitems"), source.alias("source"))

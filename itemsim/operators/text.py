"""POS-tagged descriptions: parsing, nouns and document frequency.

A *document* is one description row.  Identical rows are processed once and
carry a ``copies`` count, so repeated rows cost nothing extra but still count
(and come back repeated) wherever the corpus statistics or outputs need them.
Per-document work (splitting, tags, titles) uses array functions on
the document's own row, which needs no shuffle; a document is the natural unit
and is always processed whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.sources.partitions import scan_snapshot

NOUN_TAGS = ("NN", "NNS")


# ---------------------------------------------------------------- documents
def text_documents(tagged_text: DataFrame, catalog: DataFrame | None = None,
                   as_of: int | None = None, text: str = "pos_text") -> DataFrame:
    """Distinct descriptions with their multiplicity.

    Without ``catalog``: one row per distinct ``(pak_id, pos_text)`` of the rows
    with text.  With it: the description joined on ``pak_id`` to the catalog
    snapshot's display names (non-NULL), one row per distinct
    ``(pak_id, app_name, pos_text)``.  ``doc`` is a content hash identifying the
    row; ``copies`` counts the input rows (or join pairs) it stands for.
    """
    base = tagged_text.where(F.col(text).isNotNull()).select("pak_id", F.col(text).alias("pos_text"))
    keys = ["pak_id"]
    if catalog is not None:
        if as_of is None:
            raise ValueError("as_of is required with a catalog")
        names = scan_snapshot(catalog, as_of).where(F.col("app_name").isNotNull()).select(
            "pak_id", "app_name")
        base = base.join(names, "pak_id")
        keys = ["pak_id", "app_name"]
    base = base.withColumn("doc", F.sha2(F.concat_ws("\u0001", *keys, "pos_text"), 256))
    return base.groupBy("doc", *keys).agg(F.first("pos_text").alias("pos_text"),
                                          F.count(F.lit(1)).alias("copies"))


def catalog_descriptions(tagged_text: DataFrame, catalog: DataFrame, as_of: int) -> DataFrame:
    """Descriptions with the display name of their app: ``(pak_id, app_name, pos_text)``.

    Inner join on ``pak_id`` (exact text) with the catalog snapshot; every
    matching pair is one row, NULL texts and NULL names are left out.
    """
    names = scan_snapshot(catalog, as_of).where(F.col("app_name").isNotNull()).select(
        "pak_id", "app_name")
    return (tagged_text.where(F.col("pos_text").isNotNull()).select("pak_id", "pos_text")
            .join(names, "pak_id").select("pak_id", "app_name", "pos_text"))


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeats every row ``copies`` times (restores repeated input rows in outputs)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop(
        "_copy")


# ---------------------------------------------------------------- parsing
def tagged_tokens(pos_text: Column) -> Column:
    """``array<struct<word, tag>>`` of ``word_TAG`` pieces.

    Split at every single space; each piece split at every '_' after dropping
    trailing empty parts (the JVM ``split`` rule); only pieces of exactly two
    parts are kept.  So ``cat_NN_`` gives (cat, NN), ``_NN`` gives ('', NN), and
    ``dog_``, ``a_b_NN``, ``x__NN`` and plain words are dropped.
    """
    pieces = F.split(pos_text, " ", -1)
    parts = F.transform(pieces, lambda p: F.split(F.regexp_replace(p, "_+$", ""), "_", -1))
    two = F.filter(parts, lambda a: F.size(a) == 2)
    return F.transform(two, lambda a: F.struct(a[0].alias("word"), a[1].alias("tag")))


def parse_tagged_text(docs: DataFrame, text: str = "pos_text") -> DataFrame:
    """Adds aligned ``words`` and ``tags`` arrays (empty when nothing is kept)."""
    toks = tagged_tokens(F.col(text))
    return docs.withColumn("_t", toks).withColumn("words", F.col("_t.word")).withColumn(
        "tags", F.col("_t.tag")).drop("_t")


def extract_nouns(docs: DataFrame, tags: Sequence[str] = NOUN_TAGS, text: str = "pos_text") -> DataFrame:
    """Adds ``nouns``: words tagged exactly with one of ``tags``, in order, repeats kept."""
    allowed = F.array(*[F.lit(t) for t in tags])
    toks = tagged_tokens(F.col(text))
    return docs.withColumn("nouns", F.transform(
        F.filter(toks, lambda t: F.array_contains(allowed, t["tag"])), lambda t: t["word"]))


def title_words(name: Column) -> Column:
    """Title tokens: the name split at single spaces, empty pieces dropped, case kept."""
    return F.filter(F.split(name, " ", -1), lambda w: w != "")


# ---------------------------------------------------------------- corpus statistics
def inverse_document_frequency(docs: DataFrame, tokens: str = "nouns", copies: str = "copies") -> DataFrame:
    """``(word, df, idf)`` with ``idf = ln(N / (1 + df))``.

    ``N`` counts every document (repeats and documents without tokens
    included); ``df`` counts the documents containing the word.  IDF can be
    zero or negative.  One aggregation for ``df``; ``N`` is a one-row aggregate.
    """
    total = docs.agg(F.sum(copies).alias("n")).first()["n"] or 0
    dfs = (docs.select(F.explode(F.array_distinct(F.col(tokens))).alias("word"), copies)
           .groupBy("word").agg(F.sum(copies).cast("long").alias("df")))
    return dfs.withColumn("idf", F.log(F.lit(float(total)) / (F.lit(1.0) + F.col("df"))))


def token_vocabulary(docs: DataFrame, tokens: str = "words", min_count: int = 5,
                     copies: str = "copies") -> DataFrame:
    """Distinct tokens occurring ``>= min_count`` times over all documents, ``idx`` by count desc, word asc."""
    from itemsim.operators.ranking import position_index
    counts = (docs.select(F.explode(F.col(tokens)).alias("word"), copies)
              .groupBy("word").agg(F.sum(copies).cast("long").alias("count"))
              .where(F.col("count") >= int(min_count)))
    return position_index(counts, [F.col("count").desc(), F.col("word").asc()]).withColumn(
        "idx", F.col("idx").cast("int"))

"""The operations applied to the tables of a folder, each as a function of ``(spark, folder)``.

``tokenizers`` names the folder with the tokenizers' definitions; it defaults to
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemsim.llm import credentials, embeddings, jaccard, lines, mixing, packing, pii, quality, search, token_store, toxicity, urls
from itemsim.llm.tokens import token_ids
from itemsim.session import fresh_checkpoint_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer definition in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` in words and ``quality``: the share of words that are neither repeated phrases nor symbols."""
    m = F.col("ledger")
    waste = F.least(m["n_repeat_words"] + m["n_symbols"], m["n_words"])
    return (quality.add_ledger(docs).withColumn("size", m["n_words"])
            .withColumn("quality", F.when(m["n_words"] > 0, 1 - waste / m["n_words"]).otherwise(0.0)).drop("ledger"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last.  One row per source is sorted."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the size of the corpus takes, sources weighted 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(sized(docs).drop("text").checkpoint(), cyclic_weights(docs))
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.times") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", token_ids(F.col("text"), tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"), END_ID).alias("ids"))
    pieces = packing.cut(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to a compressed store and describes what is read back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    path = token_store.write(docs, tokenizer_file(tokenizers, "word_bpe_49k.json"), END_ID)
    return token_store.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span["kind"] == kind, True)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the sure spans by kind, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).withColumn("sure", F.filter("personal_data", lambda s: s["sure"]))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.array_compact(F.transform("sure", _is(k)))).cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("sure")), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the sure spans by kind, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    chain = credentials.train(credentials.scan(docs).drop("text").checkpoint())
    found = credentials.tag(docs, chain).withColumn("sure", F.filter("secrets", lambda s: s["kind"] != credentials.OTHER))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("sure", _is(k))).cast("bigint").alias(f"n_{k}") for k in credentials.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("sure"), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = fresh_checkpoint_folder(spark, "search-index")
    search.build_index(docs, index)
    return search.search(spark, index, docs, _table(spark, folder, "benchmark"))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that three or more documents share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document with the decisions of two policies."""
    docs = quality.add_ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    m = F.col("ledger")
    return docs.select("doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       (~quality.keeps(m, "base")).alias("base_failed"), quality.keeps(m).alias("kept"), m["failures"].alias("failures"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's address."""
    return urls.match_rules(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with cosine 0.9 or more."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), min_cosine=0.9)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fixed quarter of the ids is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.train(docs.join(labels, "doc_id")))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), n=3, percent=90)

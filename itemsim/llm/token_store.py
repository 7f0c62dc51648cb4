"""Compressed storage of token ids with access to single documents.

A store is a folder with two Parquet tables, written and read by Spark on any
file system:

- ``dictionary``: one row, the zstandard dictionary and its SHA-256.
- ``blocks``: documents in ascending id order.  A block holds the documents'
  frames end to end, their ids, the index of offsets, token counts, and the
  SHA-256 of the dictionary that the frames need.

Every document is a frame of its own, compressed with the shared dictionary, so
a short document costs few bytes and can be read without its neighbours.  The
dictionary is trained on the ids of ``SAMPLE`` documents, the first by the hash
of their ids, with at most ``SAMPLE_BYTES`` of each; it affects sizes only, never
content.

Defined cases: null is an empty text, which has the end id alone; documents
with equal ids keep one frame each; a null id comes first.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemsim.llm.tokens import ID_BYTES, encoder, token_ids
from itemsim.session import checkpoint_root

SAMPLE = 1000
SAMPLE_BYTES = 1 << 14
SAMPLE_TASKS = 16
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 20
_BLOCKS = "shard int, block int, dictionary string, doc_ids array<bigint>, offsets array<int>, n_tokens array<bigint>, total bigint, frames binary"


def _train(docs: DataFrame, tokenizer_file: str, end_id: int, key: str, text: str) -> bytes:
    """A dictionary for serialized ids, from a bounded sample."""
    ids = docs.select(F.xxhash64(key).alias("order"), key).orderBy("order", key).limit(SAMPLE)
    texts = docs.join(F.broadcast(ids.select(F.col(key).alias("sampled")).distinct()), F.col(key) == F.col("sampled"), "left_semi")
    encoded = texts.select(text).limit(SAMPLE).repartition(SAMPLE_TASKS).select(token_ids(F.col(text), tokenizer_file, end_id).alias("ids"))
    samples = [bytes(r[0]) for r in encoded.select(F.substring("ids", 1, SAMPLE_BYTES)).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to learn from
        return b"".join(samples)[:DICTIONARY_BYTES]


def write(docs: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None, *, key: str = "doc_id", text: str = "text") -> str:
    """Writes the ids of every text, ``end_id`` after each, and returns the store's folder.

    ``path`` is a new folder on storage that all executors share; by default one
    in the checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or f"{checkpoint_root(spark)}/token-store-{uuid.uuid4().hex}"
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    dictionary = _train(docs, tokenizer_file, end_id, key, text)
    digest, end = hashlib.sha256(dictionary).hexdigest(), end_id.to_bytes(ID_BYTES, "little")
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, number = encoder(definition), 0
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames, ids, tokens, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            row = {"shard": shard, "block": number, "dictionary": digest, "doc_ids": ids, "offsets": offsets, "n_tokens": tokens, "total": sum(tokens), "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())),
                ("n_tokens", pa.list_(pa.int64())), ("total", pa.int64()), ("frames", pa.binary())]))

        for batch in batches:
            for shard, doc, t in zip(*batch.columns):
                shard, data = shard.as_py(), of.encode(t.as_py() or "") + end
                frames.append(press.compress(data))
                ids.append(doc.as_py())
                tokens.append(len(data) // ID_BYTES)
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    frames, ids, tokens, size, number = [], [], [], 0, number + 1
        if frames:
            yield block()

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    ordered = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).repartitionByRange(parts, "id").sortWithinPartitions("id")
    (ordered.select(F.spark_partition_id().alias("shard"), "id", "text").mapInArrow(blocks, _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    return path


def read(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` (32-bit, little-endian).

    With ``doc_ids`` only these documents' frames are decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} is damaged")
    blocks = spark.read.parquet(f"{path}/blocks")
    # Tokens before each shard, of which there is one per written partition, and before each block of a shard.
    sums, earlier = blocks.select("shard", "block", "total"), (Window.unboundedPreceding, -1)
    shards = sums.groupBy("shard").agg(F.sum("total").alias("total"))
    shards = shards.select(F.col("shard").alias("of"), F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("total").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    starts = (sums.withColumn("within", within).join(shards, F.col("shard") == F.col("of"))
              .select(F.struct("shard", "block").alias("at"), (F.col("before") + F.col("within")).alias("start")))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.lit([*wanted]).cast("array<bigint>")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                needs, ids, offsets, n_tokens, frames, start = (c[row].as_py() for c in batch.columns)
                if needs != digest:
                    raise ValueError(f"a block of {path} needs the dictionary {needs}")
                before = start + np.cumsum([0, *n_tokens[:-1]])
                chosen = [i for i in range(len(ids)) if wanted is None or ids[i] in wanted]
                for some in (chosen[i:i + 1000] for i in range(0, len(chosen), 1000)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[i] for i in some], pa.int64()), pa.array(before[some], pa.int64()), pa.array([n_tokens[i] for i in some], pa.int64()),
                        pa.array([press.decompress(frames[offsets[i]:offsets[i + 1]]) for i in some], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, F.struct("shard", "block") == F.col("at"))
            .select("dictionary", "doc_ids", "offsets", "n_tokens", "frames", "start")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))

"""itemsim: item-to-item similarity on Apache Spark.

Builds "similar items" lists for an app catalog from behaviour logs (word2vec
over per-user item sequences) or from tagged descriptions (TextRank keywords
and word vectors), then publishes them as daily table partitions.

Sub-packages:

- ``sources``: snapshot / history / lookback scans, ingestion, sinks.
- ``functions``: Column-level helpers (vector math, number parsing, formats).
- ``operators``: DataFrame -> DataFrame building blocks (interactions,
  sequences, vocabularies, embeddings, neighbour search, text graphs, TextRank).
- ``plans``: end-to-end jobs composed from the operators.
- ``streaming``: incremental versions of the sequence and count jobs.
"""

__version__ = "0.1.0"

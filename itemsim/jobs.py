"""Ready-to-run jobs over a folder of tables.

Every function here takes ``(spark, folder)``: ``folder`` holds one Parquet
table per name (``action_log``, ``event_log``, ``app_catalog``,
``application``, ``package_map``, ``tagged_text``, ``item_vectors``,
``word_vectors``), and the result is a DataFrame.  Parameters default to the
production settings of the store's similarity jobs: the daily run for
``AS_OF``, an eight-day window (``days = 7``), ten neighbours, minimum count 5
and 100-dimensional embeddings.

Jobs that publish (daily tables, ingestion, persisted embeddings) write below
the session's warehouse folder, and streams keep their sink and progress below
``spark.checkpoint.dir``, at locations fixed per job and input, so a rerun for the
same day replaces that day and a restarted stream resumes where it stopped.
They return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.vectors import vector_norm, vector_normalize, vector_sum
from itemsim.operators import interactions as I
from itemsim.operators import sequences as S
from itemsim.operators import text as X
from itemsim.operators import textrank as R
from itemsim.operators.cooccurrence import co_used_neighbours
from itemsim.operators.embedding import TrainerSettings, train_by_segment, train_embeddings
from itemsim.operators.neighbors import (approximate_top_k, cosine_pairs, top_k_similar,
                                         usable_vectors)
from itemsim.operators.vector_store import load_embeddings, lookup_vectors, save_embeddings
from itemsim.plans import behaviour as B
from itemsim.plans import content as C
from itemsim.plans import served as V
from itemsim.plans.publish import id_list_rows, scored_rows
from itemsim.session import checkpoint_root, warehouse_root
from itemsim.sources import ingest as G
from itemsim.sources.partitions import parse_stat_date, scan_history, scan_lookback, scan_snapshot, yesterday
from itemsim.sources.sinks import write_daily_partition
from itemsim.sources.tables import read_table, table_path
from itemsim.streaming import streams as ST

log = logging.getLogger(__name__)

AS_OF = 20240614
DAYS = 7
K = 10
MIN_COUNT = 5
VECTOR_DIM = 32
WINDOW = 5
SETTINGS = TrainerSettings.of(vector_size=100, window=WINDOW, min_count=MIN_COUNT)

# Output tables of the publishing jobs.
SERVING_TABLES = {"action": "similar_by_action", "install": "similar_by_install",
                  "detail_view": "similar_by_detail_view", "vectors": "similar_from_vectors",
                  "catalog": "similar_for_catalog"}
SCORED_TABLES = {"outer_store": "scored_outer_store", "outer_game": "scored_outer_game",
                 "inner_store": "scored_inner_store", "inner_game": "scored_inner_game",
                 "keywords": "scored_keywords", "vectors": "scored_from_vectors"}


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _tag(folder: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def _table_location(spark: SparkSession, table: str, folder: str) -> tuple[str, str]:
    name = f"{table}_{_tag(folder)}"
    return name, f"{warehouse_root(spark)}/{name}"


def _publish(df: DataFrame, table: str, folder: str, as_of: int, fmt: str = "parquet") -> DataFrame:
    spark = df.sparkSession
    name, location = _table_location(spark, table, folder)
    return write_daily_partition(df, name, as_of, location, fmt)


# ---------------------------------------------------------------- scans
def catalog_snapshot(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """One day's app catalog snapshot, rows unchanged."""
    return scan_snapshot(_t(spark, folder, "app_catalog"), as_of)


def action_history(spark: SparkSession, folder: str, as_of: int = 20240610) -> DataFrame:
    """Every action-log partition up to and including ``as_of``."""
    return scan_history(_t(spark, folder, "action_log"), as_of)


def event_lookback(spark: SparkSession, folder: str, as_of: int = AS_OF, days: int = DAYS) -> DataFrame:
    """The ``days + 1`` client-log partitions ending at ``as_of``."""
    return scan_lookback(_t(spark, folder, "event_log"), as_of, days)


def active_package_map(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Active package mappings (status 1, package id present) of the snapshot."""
    return I.active_package_map(_t(spark, folder, "package_map"), as_of)


def catalog_segments(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Catalog items labelled app/game under the daily and the exploratory rule."""
    return I.catalog_segments(_t(spark, folder, "app_catalog"), as_of)


def install_events(spark: SparkSession, folder: str) -> DataFrame:
    """Successful install events of the whole client log."""
    return I.install_events(_t(spark, folder, "event_log"))


def detail_view_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detail-page views of the whole client log."""
    return I.detail_view_events(_t(spark, folder, "event_log"))


def valid_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Client events whose device id passes the validity rule."""
    return I.valid_device_events(_t(spark, folder, "event_log"))


def catalog_descriptions(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Descriptions joined to their app's display name."""
    return X.catalog_descriptions(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"),
                                  as_of)


# ---------------------------------------------------------------- interactions
def action_interactions(spark: SparkSession, folder: str, as_of: int = AS_OF, code: int = 1) -> DataFrame:
    """Segmented action-log events keyed by package id."""
    return I.action_interactions(_t(spark, folder, "action_log"), _t(spark, folder, "app_catalog"),
                                 as_of, code)


def name_keyed_action_interactions(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                   code: int = 3) -> DataFrame:
    """Action-log events keyed by display name with the store/game split."""
    return I.action_interactions(_t(spark, folder, "action_log"), _t(spark, folder, "app_catalog"),
                                 as_of, code, keyed_by="app_name", segment_rule="legacy")


def _client(spark: SparkSession, folder: str, as_of: int, days: int | None, kind: str,
            **kwargs) -> DataFrame:
    return I.client_interactions(_t(spark, folder, "event_log"), _t(spark, folder, "application"),
                                 _t(spark, folder, "package_map"), as_of, days, kind, **kwargs)


def install_interactions(spark: SparkSession, folder: str, as_of: int = AS_OF, days: int = DAYS) -> DataFrame:
    """Segmented install events of the lookback window keyed by package id."""
    return _client(spark, folder, as_of, days, "install")


def detail_view_interactions(spark: SparkSession, folder: str, as_of: int = AS_OF,
                             days: int = DAYS) -> DataFrame:
    """Segmented detail-view events of the lookback window keyed by package id."""
    return _client(spark, folder, as_of, days, "detail_view")


# ---------------------------------------------------------------- sequences and vocabularies
def action_user_sequences(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Time-ordered item sequence per (segment, user) of the action events."""
    return S.build_sequences(action_interactions(spark, folder, as_of))


def install_user_sequences(spark: SparkSession, folder: str, as_of: int = AS_OF, days: int = DAYS) -> DataFrame:
    """Time-ordered package sequence per (segment, user) of the install events."""
    return S.build_sequences(install_interactions(spark, folder, as_of, days))


def item_vocabulary(spark: SparkSession, folder: str, as_of: int = AS_OF,
                    min_count: int = MIN_COUNT) -> DataFrame:
    """Per-segment vocabulary of the action events with counts and frequency indices."""
    return S.build_vocabulary(action_interactions(spark, folder, as_of), min_count)


def vocabulary_stats(spark: SparkSession, folder: str, as_of: int = AS_OF,
                     min_count: int = MIN_COUNT) -> DataFrame:
    """Vocabulary size and retained tokens per segment of the action events."""
    return S.vocabulary_stats(action_interactions(spark, folder, as_of), min_count)


def install_item_coverage(spark: SparkSession, folder: str, as_of: int = AS_OF, days: int = DAYS,
                          min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct items, vocabulary kept and coverage per segment of the install events."""
    return S.item_coverage(install_interactions(spark, folder, as_of, days), min_count)


def frequent_item_events(spark: SparkSession, folder: str, as_of: int = AS_OF, n: int = 5) -> DataFrame:
    """Action events whose item occurs more than ``n`` times in its segment."""
    return S.filter_frequent_items(action_interactions(spark, folder, as_of), n)


def in_vocabulary_sequences(spark: SparkSession, folder: str, as_of: int = AS_OF,
                            min_count: int = MIN_COUNT) -> DataFrame:
    """Action sequences with out-of-vocabulary items removed."""
    events = action_interactions(spark, folder, as_of)
    return S.filter_in_vocabulary(events, S.build_vocabulary(events, min_count, with_index=False))


def packed_sequences(spark: SparkSession, folder: str, as_of: int = AS_OF, min_count: int = MIN_COUNT,
                     max_len: int = 1000) -> DataFrame:
    """In-vocabulary tokens of all users concatenated in user order, cut into chunks."""
    events = action_interactions(spark, folder, as_of)
    vocab = S.build_vocabulary(events, min_count, with_index=False)
    return S.pack_sequences(events, vocab, max_len)


def _context_pairs(spark: SparkSession, folder: str, profile: str, as_of: int, min_count: int,
                   window: int) -> DataFrame:
    events = action_interactions(spark, folder, as_of)
    vocab = S.build_vocabulary(events, min_count, with_index=False)
    return S.context_pairs(events, vocab, window, profile)


def context_pair_weights_lopsided(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                   min_count: int = MIN_COUNT, window: int = WINDOW) -> DataFrame:
    """Expected skip-gram pairs under the legacy trainer's lopsided random window."""
    return _context_pairs(spark, folder, "lopsided", as_of, min_count, window)


def context_pair_weights_symmetric(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                   min_count: int = MIN_COUNT, window: int = WINDOW) -> DataFrame:
    """Expected skip-gram pairs under a symmetric random window."""
    return _context_pairs(spark, folder, "symmetric", as_of, min_count, window)


# ---------------------------------------------------------------- monitoring
def cold_item_coverage(spark: SparkSession, folder: str, as_of: int = AS_OF,
                       min_count: int = MIN_COUNT) -> DataFrame:
    """Catalog coverage of the daily action job, per segment of the snapshot.

    ``catalog_items``: distinct packages of the segment; ``with_events``: those
    with at least one action event; ``in_vocabulary``: those with at least
    ``min_count`` events, which are the ones that get a published list;
    ``cold_items``: the rest.
    """
    seg = (scan_snapshot(_t(spark, folder, "app_catalog"), as_of)
           .select("pak_id", I.category_segment(F.col("app_category_id")).alias("segment"))
           .where(F.col("segment").isNotNull()).distinct())
    counts = S.item_counts(action_interactions(spark, folder, as_of)).select(
        "segment", F.col("item").alias("pak_id"), "count")
    joined = seg.join(counts, ["segment", "pak_id"], "left")
    return (joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("catalog_items"),
        F.count("count").alias("with_events"),
        F.count(F.when(F.col("count") >= int(min_count), 1)).alias("in_vocabulary"))
        .withColumn("cold_items", F.col("catalog_items") - F.col("in_vocabulary")))


def daily_list_stability(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Share of each item's published neighbours still listed the next day, per day and segment.

    ``items`` have neighbours on ``stat_date``; ``gone`` of them have no list the
    next day and count as 0.  Days that no run follows are left out.
    """
    seg = (scan_snapshot(_t(spark, folder, "app_catalog"), as_of)
           .select(F.col("pak_id").alias("items"), I.category_segment(F.col("app_category_id")).alias("segment"))
           .where(F.col("segment").isNotNull()).distinct())
    near = F.array_remove(F.array_distinct(F.flatten(F.collect_set(F.split("simitems", ",")))), "")
    lists = _t(spark, folder, "serving_lists").groupBy("stat_date", "items").agg(near.alias("near"))
    day_before = F.date_format(F.date_sub(F.to_date(F.col("stat_date").cast("string"), "yyyyMMdd"), 1), "yyyyMMdd")
    later = lists.select(day_before.cast("bigint").alias("stat_date"), "items", F.col("near").alias("later"))
    share = F.coalesce(F.size(F.array_intersect("near", "later")) / F.size("near"), F.lit(0.0))
    return (lists.where(F.size("near") > 0).join(later.select("stat_date").distinct(), "stat_date", "left_semi")
            .join(later, ["stat_date", "items"], "left").join(seg, "items").groupBy("stat_date", "segment").agg(
                F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("later").isNull(), 1)).alias("gone"),
                F.avg(share).alias("stability")))


def next_install_hit_rate(spark: SparkSession, folder: str, as_of: int = AS_OF, days: int = DAYS) -> DataFrame:
    """How often the next app that a user installs stands in the list served for the app before, per day and segment."""
    events = _client(spark, folder, as_of, days, "install", keep_day=True)
    return V.hit_rates(V.next_item_trials(events), _t(spark, folder, "serving_lists"))


def approx_distinct_items_by_segment(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct items per arrival day and segment over the whole action log."""
    events = I.action_interactions(_t(spark, folder, "action_log"), _t(spark, folder, "app_catalog"),
                                   as_of, 1, history_bound=False, keep_day=True)
    return events.groupBy("stat_date", "segment").agg(
        F.approx_count_distinct("item", rsd).cast("long").alias("distinct_items"))


def approx_distinct_users_per_item(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per (segment, item) over all history."""
    return action_interactions(spark, folder, as_of).groupBy("segment", "item").agg(
        F.approx_count_distinct("user", rsd).cast("long").alias("users"))


# ---------------------------------------------------------------- training
def train_item_embeddings(spark: SparkSession, folder: str, as_of: int = AS_OF,
                          settings: TrainerSettings = SETTINGS) -> DataFrame:
    """One model over the action sequences of both segments: ``(item, vector)``."""
    sentences = B.trainable(action_interactions(spark, folder, as_of), settings)
    return train_embeddings(sentences, settings, order=("segment", "user", "chunk"),
                            what="item model")


def train_segment_embeddings(spark: SparkSession, folder: str, as_of: int = AS_OF,
                             settings: TrainerSettings = SETTINGS) -> DataFrame:
    """An independent model per segment: ``(segment, item, vector)``."""
    sentences = B.trainable(action_interactions(spark, folder, as_of), settings)
    return train_by_segment(sentences, settings)


def _catalog_docs(spark: SparkSession, folder: str, as_of: int) -> DataFrame:
    return X.text_documents(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"), as_of)


def description_vocabulary(spark: SparkSession, folder: str, as_of: int = AS_OF,
                           min_count: int = MIN_COUNT) -> DataFrame:
    """Word vocabulary of the catalog descriptions: ``(word, count, idx)``."""
    docs = X.parse_tagged_text(_catalog_docs(spark, folder, as_of))
    return X.token_vocabulary(docs, "words", min_count).select("word", "count", "idx")


def train_description_word_embeddings(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                      settings: TrainerSettings = SETTINGS) -> DataFrame:
    """Word embeddings over every word of every catalog description."""
    return C.train_description_vectors(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"),
                                       as_of, settings)


# ---------------------------------------------------------------- behaviour jobs
def daily_similar_by_action(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K,
                            settings: TrainerSettings = SETTINGS) -> DataFrame:
    """Daily serving job over all action history; writes and returns the day's partition."""
    B.validate(as_of, k)
    rows = B.similar_by_action(_t(spark, folder, "action_log"), _t(spark, folder, "app_catalog"),
                               as_of, k, settings)
    return _publish(rows, SERVING_TABLES["action"], folder, as_of)


def _daily_client(spark, folder, kind, as_of, days, k, settings, **clients) -> DataFrame:
    as_of = yesterday() if as_of is None else as_of
    B.validate(as_of, k)
    rows = B.similar_by_client_events(_t(spark, folder, "event_log"), _t(spark, folder, "application"),
                                      _t(spark, folder, "package_map"), as_of, days, kind, k, settings, **clients)
    return _publish(rows, SERVING_TABLES[kind], folder, as_of)


def daily_similar_by_install(spark: SparkSession, folder: str, as_of: int | None = AS_OF, days: int = DAYS,
                             k: int = K, settings: TrainerSettings = SETTINGS, **clients) -> DataFrame:
    """Daily serving job over the install window; writes and returns the day's partition.

    ``as_of=None`` is yesterday; ``clients`` may hold ``store_client``, ``game_client`` and a first log day ``start``.
    """
    return _daily_client(spark, folder, "install", as_of, days, k, settings, **clients)


def daily_similar_by_detail_view(spark: SparkSession, folder: str, as_of: int | None = AS_OF,
                                 days: int = DAYS, k: int = K,
                                 settings: TrainerSettings = SETTINGS, **clients) -> DataFrame:
    """Daily serving job over the detail-view window; parameters as in :func:`daily_similar_by_install`."""
    return _daily_client(spark, folder, "detail_view", as_of, days, k, settings, **clients)


def backfill_install_lists(spark: SparkSession, folder: str, run_days: Sequence[int] | None = (20240612, 20240613, 20240614),
                           days: int = DAYS, start: int | None = None, k: int = K, settings: TrainerSettings = SETTINGS,
                           store_client: str = I.STORE_CLIENT, game_client: str = I.GAME_CLIENT) -> DataFrame:
    """Runs the install job again for past days, each from its own log window and snapshots.

    Without ``run_days`` it runs for yesterday.  ``start`` is a first log day for all runs in place of ``days``.  The
    partitions of these days are replaced, others stay; a day without frequent items keeps its partition.
    """
    runs = sorted(set(run_days)) if run_days else [yesterday()]
    for run in runs:
        B.validate(run, k)
    if days < 0 or (start is not None and parse_stat_date(start) > parse_stat_date(runs[0])):
        raise ValueError("days must be >= 0 and start not after the first run day")
    if not store_client or not game_client:
        raise ValueError("client names must not be empty")
    rows = B.similar_by_install_runs(_t(spark, folder, "event_log"), _t(spark, folder, "application"), _t(spark, folder, "package_map"),
                                     runs, days, start, k, settings, store_client, game_client)
    checkpoint_root(spark)
    rows = rows.checkpoint()
    built = [r["stat_date"] for r in rows.select("stat_date").distinct().collect()]
    written = [_publish(rows.where(F.col("stat_date") == run), SERVING_TABLES["install"], folder, run) for run in sorted(built)]
    return reduce(DataFrame.unionByName, written)


def full_catalog_lists(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K, missing: str = "skip") -> DataFrame:
    """A neighbour list for every catalog item, from behaviour or else from its description; writes the day's partition.

    ``missing='fail'`` ends the job on a keyword without a vector.
    """
    B.validate(as_of, k)
    members = catalog_segments(spark, folder, as_of).where(F.col("segment").isNotNull()).select("segment", "pak_id").distinct()
    docs = _noun_docs(spark, folder)
    keywords = C.keyword_table(docs, R.TOP_N).select("doc", "word")
    content = C.content_vectors(docs, keywords, _word_vectors(spark, folder, VECTOR_DIM), VECTOR_DIM, missing)
    rows = C.full_lists(members, _item_vectors(spark, folder), content, k)
    return _publish(rows, SERVING_TABLES["catalog"], folder, as_of).select("segment", "items", "simitems", "source", "stat_date")


def keyword_overlap_neighbours(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K) -> DataFrame:
    """Content neighbours by shared keywords, with the number that the vector recipe finds as well."""
    docs = C.description_documents(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"), as_of)
    keywords = C.keyword_table(docs, R.TOP_N).select("doc", "word")
    checkpoint_root(spark)
    docs, keywords = docs.select("doc", "app_name", "copies").checkpoint(), keywords.checkpoint()
    return C.overlapping_documents(docs, keywords, _idf(spark, folder), _word_vectors(spark, folder, VECTOR_DIM), k, VECTOR_DIM)


def _scored(spark, folder, source, as_of, k, settings, days=DAYS, query_limit=0) -> DataFrame:
    B.validate(as_of, k, source)
    rows = B.scored_similar(source, as_of, k, settings, query_limit, days,
                            action_log=_t(spark, folder, "action_log"),
                            catalog=_t(spark, folder, "app_catalog"),
                            event_log=_t(spark, folder, "event_log"),
                            application=_t(spark, folder, "application"),
                            package_map=_t(spark, folder, "package_map"))
    return _publish(rows, SCORED_TABLES[source], folder, as_of)


def scored_similar_outer_store(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K,
                               settings: TrainerSettings = SETTINGS, query_limit: int = 0) -> DataFrame:
    """Exploratory scored job: store-segment action-3 history keyed by display name."""
    return _scored(spark, folder, "outer_store", as_of, k, settings, query_limit=query_limit)


def scored_similar_outer_game(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K,
                              settings: TrainerSettings = SETTINGS, query_limit: int = 0) -> DataFrame:
    """Exploratory scored job: game-segment action-3 history keyed by display name."""
    return _scored(spark, folder, "outer_game", as_of, k, settings, query_limit=query_limit)


def scored_similar_inner_store(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K,
                               settings: TrainerSettings = SETTINGS, query_limit: int = 0) -> DataFrame:
    """Exploratory scored job: store installs of the window keyed by application name."""
    return _scored(spark, folder, "inner_store", as_of, k, settings, query_limit=query_limit)


def scored_similar_inner_game(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K,
                              settings: TrainerSettings = SETTINGS, query_limit: int = 0) -> DataFrame:
    """Exploratory scored job: game installs of the window keyed by application name."""
    return _scored(spark, folder, "inner_game", as_of, k, settings, query_limit=query_limit)


def co_action_neighbours(spark: SparkSession, folder: str, as_of: int = AS_OF, min_count: int = MIN_COUNT, k: int = K) -> DataFrame:
    """Baseline without a model: the items that share most users with each item of the action job's vocabulary."""
    events = action_interactions(spark, folder, as_of)
    used = S.in_vocabulary_events(events, S.build_vocabulary(events, min_count, with_index=False))
    return co_used_neighbours(used.select("segment", "user", "item").distinct(), k)


def recommend_for_devices(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K) -> DataFrame:
    """Ten items for each device and segment that it has not used, from the day's lists of the items it has."""
    members = catalog_segments(spark, folder, as_of).where(F.col("segment").isNotNull()).select("segment", F.col("pak_id").alias("item"))
    return V.recommendations(action_interactions(spark, folder, as_of), _t(spark, folder, "serving_lists"), members, as_of, k)


# ---------------------------------------------------------------- text and keywords
def _text_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "tagged_text").where(F.col("pos_text").isNotNull())


def parsed_tagged_text(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned word and tag lists of every description row."""
    return X.parse_tagged_text(_text_rows(spark, folder)).select("pak_id", "words", "tags")


def description_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """Common-noun list of every description row."""
    return X.extract_nouns(_text_rows(spark, folder)).select("pak_id", "nouns")


def _noun_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct descriptions with their nouns and co-occurrence graph."""
    return C.description_documents(_t(spark, folder, "tagged_text"))


def _titled_docs(spark: SparkSession, folder: str, as_of: int) -> DataFrame:
    return C.description_documents(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"),
                                   as_of, with_title=True)


def _idf(spark: SparkSession, folder: str) -> DataFrame:
    return X.inverse_document_frequency(X.extract_nouns(X.text_documents(_t(spark, folder, "tagged_text"))))


def noun_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of every noun over the description rows."""
    return _idf(spark, folder).select("word", "df", "idf")


def _per_row(docs: DataFrame, rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per-document results back on every input row the document stands for."""
    meta = docs.select("doc", "pak_id", "copies")
    return X.expand_copies(rows.join(meta, "doc")).select("pak_id", *cols)


def noun_cooccurrence_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Window-5 noun co-occurrence links of every description, both directions."""
    docs = _noun_docs(spark, folder)
    return _per_row(docs, C.weighted_graph(docs, {"u": 1.0}, window=WINDOW), ["src", "dst"])


def title_clique_edges(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Noun co-occurrence links plus links between all title words of each catalog description."""
    docs = _titled_docs(spark, folder, as_of)
    return _per_row(docs, C.weighted_graph(docs, {"u": 1.0}, window=WINDOW), ["src", "dst"])


def _word_vectors(spark: SparkSession, folder: str, dim: int | None) -> DataFrame:
    return C.word_vector_table(_t(spark, folder, "word_vectors"), dim)


def uniform_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Uniform TextRank weights on the noun graph."""
    docs = _noun_docs(spark, folder)
    return _per_row(docs, C.weighted_graph(docs, {"u": 1.0}), ["src", "dst", "weight"])


def position_edge_weights(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Position TextRank weights favouring title words on the titled graph."""
    docs = _titled_docs(spark, folder, as_of)
    return _per_row(docs, C.weighted_graph(docs, {"p": 1.0}), ["src", "dst", "weight"])


def idf_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """IDF TextRank weights on the noun graph."""
    docs = _noun_docs(spark, folder)
    return _per_row(docs, C.weighted_graph(docs, {"i": 1.0}, idf=_idf(spark, folder)),
                    ["src", "dst", "weight"])


def similarity_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Word-vector dot-product TextRank weights on the noun graph."""
    docs = _noun_docs(spark, folder)
    w = C.weighted_graph(docs, {"s": 1.0}, vectors=_word_vectors(spark, folder, None))
    return _per_row(docs, w, ["src", "dst", "weight"])


EQUAL_MIX = {"u": 1.0, "p": 1.0, "i": 1.0, "s": 1.0}


def mixed_edge_weights(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Equal blend of the four weightings on the titled graph."""
    docs = _titled_docs(spark, folder, as_of)
    w = C.weighted_graph(docs, EQUAL_MIX, idf=_idf(spark, folder),
                         vectors=_word_vectors(spark, folder, None))
    return _per_row(docs, w, ["src", "dst", "weight"])


def textrank_noun_scores(spark: SparkSession, folder: str) -> DataFrame:
    """TextRank score of every noun of every description (uniform weights)."""
    docs = _noun_docs(spark, folder)
    return _per_row(docs, C.keyword_scores(docs), ["word", "score"])


def _keywords(docs: DataFrame, **kwargs) -> DataFrame:
    """Top keywords of every description row; document columns ride through the ranking."""
    top = C.keyword_table(docs, R.TOP_N, carry=("pak_id", "copies"), **kwargs)
    return X.expand_copies(top).select("pak_id", "rank", "word", "score")


def textrank_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Top four uniform-TextRank nouns per description."""
    return _keywords(_noun_docs(spark, folder))


def textrank_idf_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Top four TextRank nouns per description with IDF edge weights."""
    return _keywords(_noun_docs(spark, folder), mix={"i": 1.0}, idf=_idf(spark, folder))


def textrank_title_keywords(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Top four TextRank words per titled description with position weights."""
    return _keywords(_titled_docs(spark, folder, as_of), mix={"p": 1.0})


def textrank_similarity_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Top four TextRank nouns per description with word-vector edge weights."""
    return _keywords(_noun_docs(spark, folder), mix={"s": 1.0},
                     vectors=_word_vectors(spark, folder, None))


def textrank_equal_mix_keywords(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Top four TextRank words per titled description under the equal blend."""
    return _keywords(_titled_docs(spark, folder, as_of), mix=EQUAL_MIX, idf=_idf(spark, folder),
                     vectors=_word_vectors(spark, folder, None))


def keyword_vector_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the top keywords' word vectors per description."""
    docs = _noun_docs(spark, folder)
    keywords = C.keyword_table(docs, R.TOP_N).select("doc", "word")
    sums = C.keyword_vector_sums(docs, keywords, _word_vectors(spark, folder, VECTOR_DIM), VECTOR_DIM)
    return _per_row(docs, sums, ["vector", "n_used"])


def keyword_similar_apps(spark: SparkSession, folder: str, as_of: int = AS_OF, k: int = K,
                         settings: TrainerSettings = SETTINGS) -> DataFrame:
    """Content job with trained word embeddings; writes and returns the scored partition."""
    B.validate(as_of, k)
    rows = C.similar_by_keywords(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"),
                                 as_of, k, settings=settings)
    return _publish(rows, SCORED_TABLES["keywords"], folder, as_of)


def publish_keyword_similar_from_word_vectors(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                              k: int = K) -> DataFrame:
    """Content job with the given word vectors: ``(app_package, sim_apps)``."""
    B.validate(as_of, k)
    return C.similar_by_keywords(_t(spark, folder, "tagged_text"), _t(spark, folder, "app_catalog"),
                                 as_of, k, _t(spark, folder, "word_vectors"), numbered=False)


# ---------------------------------------------------------------- given item vectors
def _item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return usable_vectors(_t(spark, folder, "item_vectors"), "pak_id", "vector", VECTOR_DIM)


def _categories(spark: SparkSession, folder: str, as_of: int) -> DataFrame:
    return (scan_snapshot(_t(spark, folder, "app_catalog"), as_of)
            .where(F.col("app_category_id").isNotNull())
            .select("pak_id", "app_category_id").distinct())


def top_k_similar_items(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Exact top-k cosine neighbours of every usable item vector."""
    ranked = top_k_similar(_item_vectors(spark, folder), k=k, key="pak_id")
    return ranked.select("item", "neighbor", F.col("rank").cast("int").alias("rank"), "score")


def top_k_similar_within_category(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                  k: int = K) -> DataFrame:
    """Exact top-k neighbours among items of the same catalog category."""
    vec = _item_vectors(spark, folder).join(_categories(spark, folder, as_of), "pak_id")
    ranked = top_k_similar(vec, k=k, by=["app_category_id"], key="pak_id")
    return ranked.select("app_category_id", "item", F.col("rank").cast("int").alias("rank"),
                         "neighbor", "score")


def cosine_pairs_within_category(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Cosine of every ordered pair of different items in the same category."""
    vec = _item_vectors(spark, folder).join(_categories(spark, folder, as_of), "pak_id")
    return cosine_pairs(vec, ["app_category_id"], "pak_id")


def top_k_for_frequent_items(spark: SparkSession, folder: str, as_of: int = AS_OF, n: int = 100,
                             k: int = K) -> DataFrame:
    """Top-k neighbours of the ``n`` most acted-on items; candidates are all items with a vector."""
    vec = _item_vectors(spark, folder).where(vector_norm(F.col("vector")) > 0)
    counts = action_interactions(spark, folder, as_of).groupBy(F.col("item").alias("pak_id")).agg(
        F.count(F.lit(1)).alias("freq"))
    top = (counts.join(vec.select("pak_id"), "pak_id")
           .orderBy(F.col("freq").desc(), F.col("pak_id").asc()).limit(int(n)))
    queries = vec.join(top.select("pak_id"), "pak_id")
    ranked = top_k_similar(queries, vec, k=k, key="pak_id")
    return ranked.select("item", F.col("rank").cast("int").alias("rank"), "neighbor", "score")


def similar_for_recent_installs(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                k: int = K) -> DataFrame:
    """Top-k neighbours of every package installed on ``as_of``, searched over all vectors."""
    vec = _item_vectors(spark, folder)
    installed = install_interactions(spark, folder, as_of, 0).select(F.col("item").alias("pak_id")).distinct()
    queries = vec.join(installed, "pak_id", "left_semi")
    ranked = top_k_similar(queries, vec, k=k, key="pak_id")
    return ranked.select("item", F.col("rank").cast("int").alias("rank"), "neighbor", "score")


def vector_lookup(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Each catalog item with its usable vector, or NULL."""
    items = (scan_snapshot(_t(spark, folder, "app_catalog"), as_of)
             .select("pak_id").where(F.col("pak_id").isNotNull()).distinct())
    return lookup_vectors(items, _item_vectors(spark, folder)).select("pak_id", "vector")


def normalized_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length version of every usable item vector (NULL for a zero vector)."""
    return _item_vectors(spark, folder).select("pak_id", vector_normalize(F.col("vector")).alias("unit"))


def item_vector_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Component sum and squared norm of every usable item vector."""
    v = F.col("vector")
    return _item_vectors(spark, folder).select(
        "pak_id", vector_sum(v).alias("component_sum"),
        F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
        .alias("squared_norm"))


def publish_similar_from_item_vectors(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                      k: int = K) -> DataFrame:
    """Serving id lists per catalog segment from the given item vectors; writes the day's partition."""
    B.validate(as_of, k)
    seg = (I.catalog_segments(_t(spark, folder, "app_catalog"), as_of)
           .where(F.col("segment").isNotNull()).select("pak_id", "segment").distinct())
    vec = _item_vectors(spark, folder).join(seg, "pak_id")
    rows = id_list_rows(vec, k, ("segment",), "pak_id", as_of)
    return _publish(rows, SERVING_TABLES["vectors"], folder, as_of)


def publish_scored_from_item_vectors(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                     k: int = K) -> DataFrame:
    """Scored legacy-format rows from the given item vectors; writes the day's partition."""
    B.validate(as_of, k)
    vec = _item_vectors(spark, folder)
    ranked = top_k_similar(vec, k=k, key="pak_id")
    items = vec.select(F.col("pak_id").alias("item"), F.col("pak_id").alias("label"))
    rows = scored_rows(items, ranked, None, as_of)
    return _publish(rows, SCORED_TABLES["vectors"], folder, as_of)


def neighbour_category_agreement(spark: SparkSession, folder: str, as_of: int = AS_OF,
                                 k: int = K) -> DataFrame:
    """Embedding quality check: per catalog category, how many of its items' top-k
    neighbours (searched over all usable vectors) share the category.

    Output ``(app_category_id, items, pairs, same_category_pairs, agreement)``;
    a package listed under two categories counts as a member of both.
    """
    cats = _categories(spark, folder, as_of)
    ranked = top_k_similar(_item_vectors(spark, folder), k=k, key="pak_id").select("item", "neighbor")
    mine = ranked.join(cats.withColumnRenamed("pak_id", "item"), "item")
    same = cats.select(F.col("pak_id").alias("neighbor"), F.col("app_category_id").alias("_nc"), F.lit(1).alias("_same"))
    scored = mine.join(same, (mine["neighbor"] == same["neighbor"]) & (mine["app_category_id"] == same["_nc"]),
                       "left").select("app_category_id", "item", F.coalesce("_same", F.lit(0)).alias("_same"))
    return (scored.groupBy("app_category_id").agg(
        F.countDistinct("item").alias("items"), F.count(F.lit(1)).alias("pairs"),
        F.sum("_same").cast("long").alias("same_category_pairs"))
        .withColumn("agreement", F.col("same_category_pairs") / F.col("pairs")))


def approx_top_k_similar_items(spark: SparkSession, folder: str, k: int = K, probes: int | None = None) -> DataFrame:
    """Approximate top-k neighbours by an inverted-file search over k-means cells."""
    return approximate_top_k(_item_vectors(spark, folder), k, "pak_id", "vector", probes=probes)


def save_and_reload_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the item vectors with metadata (invalid rows quarantined) and loads them back."""
    import uuid
    root = f"{warehouse_root(spark)}/item_vectors_store_{_tag(folder)}/{uuid.uuid4().hex}"
    save_embeddings(_t(spark, folder, "item_vectors"), f"{root}/vectors", "pak_id", "vector",
                    VECTOR_DIM, quarantine=f"{root}/quarantine")
    return load_embeddings(spark, f"{root}/vectors")


# ---------------------------------------------------------------- ingestion and daily tables
def _ingest_locations(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = f"{warehouse_root(spark)}/{name}_{_tag(folder)}"
    return f"{base}/clean", f"{base}/quarantine"


def ingest_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the raw action-log files into a day-partitioned table."""
    out, bad = _ingest_locations(spark, "action_log_ingested", folder)
    return G.ingest_action_log(spark, table_path(folder, "action_log"), out, bad)


def ingest_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the raw client event-log files into a day-partitioned table."""
    out, bad = _ingest_locations(spark, "event_log_ingested", folder)
    return G.ingest_event_log(spark, table_path(folder, "event_log"), out, bad)


def write_catalog_segments_partition(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Writes the day's catalog segment labels as one partition of a daily table."""
    return _publish(catalog_segments(spark, folder, as_of), "catalog_segments_daily", folder, as_of)


# ---------------------------------------------------------------- streaming
def _stream_source(folder: str, name: str) -> str:
    """Glob of the table's files: a file stream needs a folder or pattern, not a single file."""
    return f"{table_path(folder, name)}*"


def _stream_locations(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """Sink and progress folders of a stream, kept side by side under the checkpoint root.

    They must live and go together: progress without its sink would skip files
    whose output is gone.
    """
    base = f"{checkpoint_root(spark)}/partial_streams/{name}_{_tag(folder)}"
    return f"{base}/sink", f"{base}/progress"


def _dims(spark: SparkSession, folder: str, as_of: int) -> tuple[DataFrame, DataFrame]:
    return (scan_snapshot(_t(spark, folder, "application"), as_of),
            scan_snapshot(_t(spark, folder, "package_map"), as_of))


def streaming_action_sequences(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Per-user action sequences kept up to date from the action-log file stream."""
    sink, ckpt = _stream_locations(spark, "stream_action_sequences", folder)
    catalog = scan_snapshot(_t(spark, folder, "app_catalog"), as_of)
    return ST.stream_action_sequences(spark, _stream_source(folder, "action_log"), catalog, as_of, sink, ckpt)


def streaming_install_sequences(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Per-user install sequences kept up to date from the client event stream."""
    sink, ckpt = _stream_locations(spark, "stream_install_sequences", folder)
    app, pmap = _dims(spark, folder, as_of)
    return ST.stream_install_sequences(spark, _stream_source(folder, "event_log"), app, pmap, as_of, sink, ckpt)


def streaming_daily_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-arrival-day action counts per package and action code."""
    sink, ckpt = _stream_locations(spark, "stream_daily_item_counts", folder)
    return ST.stream_daily_item_counts(spark, _stream_source(folder, "action_log"), sink, ckpt)


def streaming_daily_install_counts(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Running per-arrival-day valid installs and distinct users per package."""
    sink, ckpt = _stream_locations(spark, "stream_daily_install_counts", folder)
    app, pmap = _dims(spark, folder, as_of)
    return ST.stream_daily_install_counts(spark, _stream_source(folder, "event_log"), app, pmap, as_of,
                                          sink, ckpt)


def streaming_late_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, late rows, early rows and unreadable times of the action log."""
    sink, ckpt = _stream_locations(spark, "stream_late_row_counts", folder)
    return ST.stream_late_row_counts(spark, _stream_source(folder, "action_log"), sink, ckpt)

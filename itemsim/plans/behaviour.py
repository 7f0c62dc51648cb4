"""Behaviour-based similar-item jobs: events -> sequences -> word2vec -> top-k -> daily partition.

Daily serving jobs (one model per segment, id lists):

- :func:`similar_by_action`: all action-log history of one action code.
- :func:`similar_by_client_events`: the last ``days + 1`` days of installs or
  detail-page views from the client log.

Exploratory scored jobs (one segment, one model, items keyed by display name):
:func:`scored_similar`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.formats import format_id_list
from itemsim.operators import interactions as I
from itemsim.operators import sequences as S
from itemsim.operators.embedding import TrainerSettings, train_by_segment, train_embeddings
from itemsim.operators.neighbors import neighbor_lists, top_k_similar
from itemsim.plans.publish import id_list_rows, scored_rows
from itemsim.sources.partitions import parse_stat_date

log = logging.getLogger(__name__)

SEGMENTS = ("app", "game")

# Exploratory sources: (log family, segment rule, segment, action code or event kind).
SCORED_SOURCES = {
    "outer_store": ("action", "legacy", "store", 3),
    "outer_game": ("action", "legacy", "game", 3),
    "inner_store": ("client", "client", "app", "install"),
    "inner_game": ("client", "client", "game", "install"),
}


def validate(as_of: int, k: int, source: str | None = None) -> None:
    """Checks job parameters before anything is read: the day, ``k`` and the scored source."""
    if source is not None and source not in SCORED_SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {sorted(SCORED_SOURCES)}")
    parse_stat_date(as_of)
    if k <= 0:
        raise ValueError("k must be positive")


def trainable(events: DataFrame, settings: TrainerSettings, by: Sequence[str] = ("segment",)) -> DataFrame:
    """The training sentences of events under ``settings``."""
    return S.training_sentences(events, by, settings.max_sentence_length, settings.min_count, settings.window)


def similar_from_events(events: DataFrame, as_of: int, k: int, settings: TrainerSettings,
                        segments=SEGMENTS) -> DataFrame:
    """Segmented events -> per-segment models -> serving rows ``(items, simitems, stat_date)``."""
    sentences = trainable(events, settings)
    vectors = train_by_segment(sentences, settings, segments)
    return id_list_rows(vectors, k, ("segment",), "item", as_of)


def similar_by_action(action_log: DataFrame, catalog: DataFrame, as_of: int, k: int = 10,
                      settings: TrainerSettings = TrainerSettings(), code: int = 1) -> DataFrame:
    """Daily job over all action-log history up to ``as_of`` of one action code."""
    validate(as_of, k)
    events = I.action_interactions(action_log, catalog, as_of, code)
    return similar_from_events(events, as_of, k, settings)


def similar_by_client_events(event_log: DataFrame, application: DataFrame, package_map: DataFrame,
                             as_of: int, days: int = 7, kind: str = "install", k: int = 10,
                             settings: TrainerSettings = TrainerSettings(), store_client: str = I.STORE_CLIENT,
                             game_client: str = I.GAME_CLIENT, start: int | None = None) -> DataFrame:
    """Daily job over ``days + 1`` days of installs (``kind='install'``) or detail views."""
    validate(as_of, k)
    events = I.client_interactions(event_log, application, package_map, as_of, days, kind,
                                   store_client=store_client, game_client=game_client, start=start)
    return similar_from_events(events, as_of, k, settings)


def similar_by_install_runs(event_log: DataFrame, application: DataFrame, package_map: DataFrame, runs: Sequence[int],
                            days: int = 7, start: int | None = None, k: int = 10, settings: TrainerSettings = TrainerSettings(),
                            store_client: str = I.STORE_CLIENT, game_client: str = I.GAME_CLIENT) -> DataFrame:
    """The install job of several days at once: ``(items, simitems, stat_date)``, with a model for each day and segment.

    A day's segment without frequent items is skipped with a warning.
    """
    events = I.install_interactions_by_run(event_log, application, package_map, runs, days, start, store_client, game_client)
    model = F.concat_ws("/", "run", "segment")
    sentences = trainable(events, settings, ("run", "segment")).withColumn("model", model)
    vectors = train_by_segment(sentences, settings, [f"{run}/{s}" for run in runs for s in SEGMENTS], "model")
    ranked = top_k_similar(vectors, k=k, by=("model",))
    rows = vectors.select("model", "item").join(neighbor_lists(ranked, ("model",)), ["model", "item"], "left")
    return rows.select(F.col("item").alias("items"), format_id_list(F.col("neighbors.neighbor")).alias("simitems"),
                       F.split_part("model", F.lit("/"), F.lit(1)).cast("long").alias("stat_date"))


def scored_from_events(events: DataFrame, as_of: int, k: int, settings: TrainerSettings,
                       query_limit: int = 0) -> DataFrame:
    """One-segment events -> one model -> scored rows numbered by descending frequency.

    ``query_limit > 0`` publishes only the most frequent items; candidates stay
    the whole vocabulary.
    """
    vocab = S.build_vocabulary(events, settings.min_count, by=())
    sentences = trainable(events, settings, ())
    vectors = train_embeddings(sentences, settings, order=("user", "chunk"), what="scored model")
    queries = vectors
    if query_limit and query_limit > 0:
        queries = vectors.join(vocab.where(F.col("idx") < int(query_limit)).select("item"), "item")
    ranked = top_k_similar(queries, vectors, k=k, key="item")
    items = queries.select("item", F.col("item").alias("label"))
    ids = vocab.select("item", F.col("idx").alias("id"))
    return scored_rows(items, ranked, ids, as_of)


def scored_similar(source: str, as_of: int, k: int = 10, settings: TrainerSettings = TrainerSettings(),
                   query_limit: int = 0, days: int = 7, *, action_log: DataFrame | None = None,
                   catalog: DataFrame | None = None, event_log: DataFrame | None = None,
                   application: DataFrame | None = None,
                   package_map: DataFrame | None = None) -> DataFrame:
    """Exploratory scored job for one ``source`` of :data:`SCORED_SOURCES`, keyed by display name."""
    if source not in SCORED_SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {sorted(SCORED_SOURCES)}")
    validate(as_of, k)
    family, rule, segment, what = SCORED_SOURCES[source]
    if family == "action":
        if action_log is None or catalog is None:
            raise ValueError(f"{source} needs action_log and catalog")
        events = I.action_interactions(action_log, catalog, as_of, what, keyed_by="app_name",
                                       segment_rule=rule, segments=(segment,))
    else:
        if event_log is None or application is None or package_map is None:
            raise ValueError(f"{source} needs event_log, application and package_map")
        events = I.client_interactions(event_log, application, package_map, as_of, days, what,
                                       keyed_by="fname", segments=(segment,))
    return scored_from_events(events.drop("segment"), as_of, k, settings, query_limit)

"""Per-user item sequences, vocabularies and the trainer's views of them.

Input everywhere is an interactions table ``(user, item, ts, segment)``; the
``by`` argument names the columns that keep models apart (``segment`` by
default).  Times are compared as text; ties are broken by item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.ranking import position_index


# Items of a sequence whose context pairs are formed in one row.
PAIRED_ITEMS = 128


def build_sequences(interactions: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """One row per ``(by, user)``: ``items`` ordered by ``(ts, item)``, repeats kept, no cap.

    The list of a user is built with a single aggregation; it is the published
    shape of a sequence.  Training does not need it whole (see
    :func:`training_sentences`).
    """
    ev = interactions.where(F.col("user").isNotNull() & F.col("item").isNotNull()
                            & F.col("ts").isNotNull())
    return (ev.groupBy(*by, "user")
            .agg(F.array_sort(F.collect_list(F.struct("ts", "item"))).alias("_s"))
            .select(*by, "user", F.col("_s.item").alias("items")))


def item_counts(interactions: DataFrame, by: Sequence[str] = ("segment",), item: str = "item") -> DataFrame:
    """Occurrences (events, not users) of each item per ``by`` group."""
    return interactions.where(F.col(item).isNotNull()).groupBy(*by, item).agg(
        F.count(F.lit(1)).alias("count"))


def build_vocabulary(interactions: DataFrame, min_count: int = 5, by: Sequence[str] = ("segment",),
                     item: str = "item", with_index: bool = True) -> DataFrame:
    """Items with ``count >= min_count`` per group, with ``idx`` = 0-based rank by
    count descending, ties by item ascending."""
    vocab = item_counts(interactions, by, item).where(F.col("count") >= int(min_count))
    if not with_index:
        return vocab
    out = position_index(vocab, [F.col("count").desc(), F.col(item).asc()], by=by)
    return out.withColumn("idx", F.col("idx").cast("int"))


def vocabulary_stats(interactions: DataFrame, min_count: int = 5,
                     by: Sequence[str] = ("segment",)) -> DataFrame:
    """Per group: vocabulary size, retained tokens and all tokens after min-count pruning."""
    counts = item_counts(interactions, by)
    kept = F.col("count") >= int(min_count)
    return counts.groupBy(*by).agg(
        F.count(F.when(kept, F.lit(1))).alias("vocab_size"),
        F.coalesce(F.sum(F.when(kept, F.col("count"))), F.lit(0)).cast("long").alias("retained_tokens"),
        F.sum("count").cast("long").alias("total_tokens"))


def item_coverage(interactions: DataFrame, min_count: int = 5, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Size diagnostics: distinct items before pruning, vocabulary kept and coverage per group."""
    counts = item_counts(interactions, by)
    kept = F.col("count") >= int(min_count)
    return counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("distinct_items"),
        F.count(F.when(kept, F.lit(1))).alias("vocab_size"),
        F.coalesce(F.sum(F.when(kept, F.col("count"))), F.lit(0)).cast("long").alias("retained_tokens"),
        F.sum("count").cast("long").alias("total_tokens"),
    ).withColumn("coverage", F.col("vocab_size") / F.col("distinct_items"))


def filter_frequent_items(interactions: DataFrame, n: int, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Events whose item occurs strictly more than ``n`` times in its group (repeats count)."""
    frequent = item_counts(interactions, by).where(F.col("count") > int(n)).select(*by, "item")
    return interactions.join(frequent, [*by, "item"], "left_semi").select(*interactions.columns)


def in_vocabulary_events(interactions: DataFrame, vocabulary: DataFrame,
                         by: Sequence[str] = ("segment",)) -> DataFrame:
    """Events whose item is in its group's vocabulary (a semi-join; the vocabulary is
    bounded by the model size limit, so it is usually broadcast)."""
    return interactions.join(vocabulary.select(*by, "item"), [*by, "item"], "left_semi")


def filter_in_vocabulary(interactions: DataFrame, vocabulary: DataFrame,
                         by: Sequence[str] = ("segment",)) -> DataFrame:
    """User sequences with out-of-vocabulary items removed, so the survivors become
    adjacent; users left with nothing are dropped."""
    return build_sequences(in_vocabulary_events(interactions, vocabulary, by), by)


def sequence_positions(interactions: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Adds ``pos``: the 0-based position of each event in its user's sequence.

    Computed by :func:`position_index` over ``(by, user)`` groups, so a very
    active user is numbered across several tasks rather than inside one.
    """
    ev = interactions.where(F.col("user").isNotNull() & F.col("item").isNotNull()
                            & F.col("ts").isNotNull())
    return position_index(ev, ["ts", "item"], by=[*by, "user"], name="pos")


def training_sentences(interactions: DataFrame, by: Sequence[str] = ("segment",),
                       max_len: int = 1000, min_count: int = 0, window: int = 0) -> DataFrame:
    """User sequences of the items with ``min_count`` events, cut into pieces of at most ``max_len`` items.

    This is the form the word2vec trainer consumes (it splits longer sentences
    at the same length itself), built so that a very active user becomes many
    bounded rows instead of one huge array.  Rare items go before the cut, so that their
    neighbours become adjacent, and each piece begins with the last ``window`` items of the one before, so
    that no pair within the window is lost.  Output: ``(by, user, chunk, items)``.
    """
    step = int(max_len) - int(window)
    if step <= int(window):
        raise ValueError("max_len must be more than twice the window")
    if min_count > 1:
        interactions = in_vocabulary_events(interactions, build_vocabulary(interactions, min_count, by, with_index=False), by)
    pos = sequence_positions(interactions, by)
    chunk = F.floor(F.col("pos") / step)
    ahead = F.floor((F.col("pos") + int(window)) / step)
    last = F.col("_s")[F.size("_s") - 1]["pos"]
    return (pos.withColumn("chunk", F.explode(F.sequence(chunk, ahead)))
            .groupBy(*by, "user", "chunk").agg(F.array_sort(F.collect_list(F.struct("pos", "item"))).alias("_s"))
            .where(last >= F.col("chunk") * step)
            .select(*by, "user", "chunk", F.col("_s.item").alias("items")))


def pack_sequences(interactions: DataFrame, vocabulary: DataFrame, max_len: int = 1000,
                   by: Sequence[str] = ("segment",)) -> DataFrame:
    """In-vocabulary tokens of all users concatenated in user order (as text), each
    user's internal order kept, cut into chunks of ``max_len`` numbered from 0."""
    if max_len <= 0:
        raise ValueError("max_len must be positive")
    ev = in_vocabulary_events(interactions, vocabulary, by)
    ranked = position_index(ev, ["user", "ts", "item"], by=by, name="gpos")
    return (ranked.groupBy(*by, F.floor(F.col("gpos") / int(max_len)).cast("long").alias("chunk"))
            .agg(F.array_sort(F.collect_list(F.struct("gpos", "item"))).alias("_s"))
            .select(*by, "chunk", F.col("_s.item").alias("items")))


def lopsided_window_weight(offset: int, window: int = 5) -> float:
    """Probability that the legacy trainer samples the pair at ``offset``.

    Its random window start ``b`` in ``[0, window)`` covers offsets ``b - window``
    to ``window - 2b``, which is lopsided; for window 5 the weights of offsets
    -5..-1 are 0.2, 0.4, 0.6, 0.8, 0.8 and of +1..+5 are 0.6, 0.4, 0.4, 0.2, 0.2.
    """
    w = window
    hits = min(w - 1, w + offset, (w - offset) // 2) + 1
    return max(0, hits) / w


def symmetric_window_weight(offset: int, window: int = 5) -> float:
    """Probability of sampling ``offset`` under a symmetric random window: ``(w - |o| + 1) / w``."""
    return max(0, window - abs(offset) + 1) / window


def context_pairs(interactions: DataFrame, vocabulary: DataFrame, window: int = 5,
                  profile: str = "symmetric", by: Sequence[str] = ("segment",)) -> DataFrame:
    """Expected skip-gram pairs ``(center, context)`` with summed sampling weight.

    Each user's in-vocabulary sequence is kept on its own.  It is cut into short pieces, each of which begins
    with the last ``window`` items of the one before.  All pairs lie within a piece and
    are counted where their later item is new, so that nothing is joined and a very active
    user spreads over many rows.
    """
    weight_of = {"symmetric": symmetric_window_weight, "lopsided": lopsided_window_weight}.get(profile)
    if weight_of is None:
        raise ValueError("profile must be 'symmetric' or 'lopsided'")
    events = in_vocabulary_events(interactions, vocabulary, by)
    pieces = training_sentences(events, by, max_len=max(PAIRED_ITEMS, 3 * window), window=window)
    new = F.when(F.col("chunk") == 0, 1).otherwise(int(window))
    ahead, back = (F.array(*[F.lit(weight_of(sign * o, window)) for o in range(1, window + 1)]) for sign in (1, -1))
    before = F.slice("items", F.greatest(F.col("at") - int(window) + 1, F.lit(1)), F.least(F.col("at"), F.lit(int(window))))
    later = (pieces.select(*by, "items", new.alias("new"), F.posexplode("items").alias("at", "b"))
             .where(F.col("at") >= F.col("new")).select(*by, "b", F.reverse(before).alias("before")))
    pairs = later.select(*by, "b", F.posexplode("before").alias("o", "a"))
    both = F.explode(F.array(F.struct(F.col("a").alias("center"), F.col("b").alias("context"), F.get(ahead, F.col("o")).alias("w")),
                             F.struct(F.col("b").alias("center"), F.col("a").alias("context"), F.get(back, F.col("o")).alias("w"))))
    return pairs.select(*by, both.alias("p")).select(*by, "p.*").groupBy(*by, "center", "context").agg(
        F.sum("w").alias("weight"), F.count(F.lit(1)).alias("pair_count"))

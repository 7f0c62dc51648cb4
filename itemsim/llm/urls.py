"""Exact list membership of web addresses with a cascade of Bloom filters.

A rule is a host and the beginning of a path.  An address can only be matched by
its own keys: its host or a parent domain, joined with a beginning of its path, as long as those of some rule.
All keys of all addresses are the universe.  Level 0 of the cascade encodes the
listed keys; level 1 the keys of the universe that pass level 0 but are not
listed; level 2 the listed keys that pass level 1; and so on until no key passes
wrongly.  For every key of the universe the first level that it fails tells
whether it is listed, without an error and without a join.

Filters hold a few bits per listed key, so what reaches the executors is
bounded by the list, not by the addresses.

Defined cases: null, or an address without ``://``, has empty host and path and
matches no rule; of two rules for the same key the first listed counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.texts import mix

MAX_FILTER_BYTES = 1 << 28
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """From the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Bloom:
    """One Bloom filter over 64-bit keys; ``level`` makes the filters of a cascade independent."""

    bits: np.ndarray
    level: int
    n_hashes: int

    @staticmethod
    def of(keys: np.ndarray, rate: float, level: int) -> Bloom:
        """A filter over ``keys`` that lets through about ``rate`` of all others."""
        n_hashes = max(1, round(-math.log2(rate)))
        size = max(64, math.ceil(len(keys) * n_hashes / math.log(2)))
        if size > MAX_FILTER_BYTES:
            raise ValueError(f"a filter over {len(keys)} keys would take more than {MAX_FILTER_BYTES} bytes")
        bloom = Bloom(np.zeros(size, bool), level, n_hashes)
        for at in bloom._places(keys):
            bloom.bits[at] = True
        return bloom

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        first = mix(keys + np.uint64(self.level + 1))
        step = mix(first) | np.uint64(1)
        for i in range(self.n_hashes):
            yield (first + np.uint64(i) * step) % np.uint64(len(self.bits))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which keys the filter lets through."""
        return np.logical_and.reduce([self.bits[at] for at in self._places(keys)])


@dataclass
class Cascade:
    """Levels of Bloom filters; exact for every key of the universe it was built over."""

    levels: list[Bloom] = field(default_factory=list)

    def extend(self, inside: np.ndarray, outside: np.ndarray) -> Cascade:
        """Adds levels until no key of ``outside`` is taken for one of ``inside``, which the last level encodes."""
        while len(outside):
            self.levels.append(Bloom.of(outside, 0.5, len(self.levels)))
            inside, outside = outside, inside[self.levels[-1].passes(inside)]
        return self

    def lists(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed: it passes an odd number of levels before it fails one."""
        depth, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in self.levels:
            left = left[level.passes(keys[left])]
            depth[left] += 1
        return depth % 2 == 1


def build_cascade(universe: DataFrame, listed: np.ndarray, key: str = "key") -> Cascade:
    """The cascade for the ``listed`` keys over all keys in ``universe``.

    Level 0 lets through about as many unlisted keys as there are listed ones.
    Those return to the driver and become the next level.
    """
    if not len(listed):
        return Cascade()
    first = Bloom.of(listed, min(0.5, len(listed) / max(1, universe.count())), 0)
    shared = universe.sparkSession.sparkContext.broadcast(first)

    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(shared.value.passes(keys.to_numpy(np.int64).view(np.uint64)))

    found = universe.where(passes(F.col(key))).toPandas()[key].to_numpy(np.int64).view(np.uint64)
    return Cascade([first]).extend(listed, np.setdiff1d(found, listed))


def match_rules(pages: DataFrame, rules: list[tuple[str, str, str]], *, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest matching ``rule`` or null, and its ``verdict``.

    ``rules`` holds (verdict, host, beginning of the path).  A rule matches its
    host and all subdomains.  An address that no rule matches is allowed.
    """
    verdicts = {}
    for verdict, rule_host, rule_path in rules:
        verdicts.setdefault(rule_host + rule_path, verdict)
    lengths = sorted({len(rule_path) for _, _, rule_path in rules}, reverse=True)
    parsed = pages.withColumn("host", host(F.col(url))).withColumn("path", path(F.col(url)))
    # Parent domains with as many labels as some rule's host.
    depths = sorted({rule_host.count(".") + 1 for _, rule_host, _ in rules})
    dots = F.char_length("host") - F.char_length(F.replace("host", F.lit(".")))
    domains = F.filter(F.array(*[F.when(dots >= n - 1, F.substring_index("host", ".", -n)) for n in depths]), F.isnotnull) if depths else F.array().cast("array<string>")
    starts = F.array(*[F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths]) if lengths else F.array().cast("array<string>")
    keys = F.flatten(F.transform(domains, lambda d: F.transform(F.filter(starts, F.isnotnull), lambda p: F.concat(d, p))))
    keys = F.when(F.col("host") != "", F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))
    keyed = parsed.withColumn("keys", keys)
    universe = keyed.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key")).distinct()
    spark = pages.sparkSession
    codes = dict(spark.createDataFrame([*verdicts], "string").select("value", F.xxhash64("value")).collect()) if verdicts else {}
    listed = np.array([*codes.values()], np.int64).view(np.uint64)
    blocked = np.array([codes[k] for k, verdict in verdicts.items() if verdict == "block"], np.int64).view(np.uint64)
    blocks = Cascade([Bloom.of(blocked, 0.5, 0)]) if len(blocked) else Cascade()
    others = np.setdiff1d(listed, blocked)
    if blocks.levels:
        blocks.extend(blocked, others[blocks.levels[0].passes(others)])
    cascades = spark.sparkContext.broadcast((build_cascade(universe, listed), blocks))

    @F.pandas_udf("array<tinyint>")
    def status(codes: pd.Series) -> pd.Series:
        """0: not listed, 1: allowed, 2: blocked."""
        flat = np.concatenate([np.zeros(0, np.int64), *codes]).astype(np.int64).view(np.uint64)
        rules_, blocks_ = cascades.value
        found = rules_.lists(flat)
        found = found.astype(np.int8) + (found & blocks_.lists(flat))
        return pd.Series(np.split(found, np.cumsum([len(c) for c in codes])[:-1]), dtype=object)

    listed_keys = F.transform(F.arrays_zip("keys", status(F.transform("keys", lambda k: F.xxhash64(k))).alias("status")),
                              lambda x: F.struct((x["status"] > 0).alias("listed"), F.char_length(x["keys"]).alias("n"), x["keys"].alias("key"), x["status"].alias("status")))
    return (keyed.withColumn("keys", F.array_max(listed_keys))
            .withColumn("rule", F.when(F.col("keys.listed"), F.col("keys.key")))
            .withColumn("verdict", F.when(F.col("keys.listed") & (F.col("keys.status") == 2), "block").otherwise("allow")).drop("keys"))

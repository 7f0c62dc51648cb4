"""Quality rules as a ledger: measure once, decide as often as needed.

``add_ledger`` reads every text once and adds one struct column with the
measurements and ``failures``, a bitmask with one bit for each failed rule.  A
policy is a set of rules; policies are applied, compared and taken apart on the
ledger alone, with bitwise operations, without reading a text again.

Defined cases: a null or empty text has no words and fails ``few_words``; a
measurement is never null; repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from itemsim.llm.texts import SPACE, mix, repeated, slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), range(97, 123))


def rules(m: Column) -> dict[str, Column]:
    """Each rule's failure condition over the measurements ``m``, in the order of its bits."""
    words = m["n_words"]
    return {
        "few_words": words < 50,
        "repeated_phrases": 100 * m["n_repeat_words"] > 50 * words,
        "symbols": 100 * m["n_symbols"] > 10 * words,
        "repeated_lines": 100 * m["n_dup_lines"] > 50 * m["n_lines"],
        "short_words": m["word_chars"] < 2 * words,
        "long_words": m["word_chars"] > 20 * words,
        "capitals": 100 * m["n_upper"] > 40 * m["n_letters"],
    }


#: Rules by policy version.  A new version is a new entry; old ones stay, so that old decisions can be repeated.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "short_words", "long_words", "capitals"),
}


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measure(text: pa.Array) -> pa.Array:
    """The measurements of each text."""
    parts: list[list[np.ndarray]] = [[] for _ in MEASURES]
    for t in slices(text):
        starts, ends, owner = t.words()
        n_words = np.bincount(owner, minlength=len(t))
        salt = mix(np.arange(len(t), dtype=np.uint64))

        line_starts, line_ends, line_owner = t.runs(t.data != 10)
        spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, line_owner = line_starts[spoken], line_ends[spoken], line_owner[spoken]
        lines = t.codes(line_starts, line_ends) ^ salt[line_owner]
        distinct = np.unique(lines, return_index=True)[1]
        n_lines = np.bincount(line_owner, minlength=len(t))

        w = t.codes(starts, ends)
        inside = owner[2:] == owner[:-2]
        windows = mix(mix(mix(w[:-2]) + w[1:-1]) + w[2:])[inside] ^ salt[owner[2:][inside]]
        again = np.zeros(len(w), bool)
        first = np.flatnonzero(inside)[repeated(windows)]
        for k in range(3):
            again[first + k] = True

        for part, values in zip(parts, (
            n_words, t.count(~SPACE[t.data] & ((t.data & 0xC0) != 0x80)), t.count(_SYMBOL[t.data]),
            n_lines - np.bincount(line_owner[distinct], minlength=len(t)), np.bincount(owner[again], minlength=len(t)),
            n_lines, t.count(_UPPER[t.data]), t.count(_LETTER[t.data]),
        )):
            part.append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *p]).astype(np.int64)) for p in parts], list(MEASURES))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = _bits()
    return sum(bits[name] for name in POLICIES[policy])


def _bits() -> dict[str, int]:
    return {name: 1 << i for i, name in enumerate(rules(F.col("m")))}


def add_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """``docs`` with the struct column ``ledger``: the measurements and ``failures``."""
    measured = docs.withColumn(ledger, measure(F.col(text)))
    failures = sum((F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, failed in enumerate(rules(F.col(ledger)).values())), F.lit(0).cast("bigint"))
    return measured.withColumn(ledger, F.col(ledger).withField("failures", failures))


def keeps(ledger: Column, policy: str = "v1") -> Column:
    """Whether the policy keeps the document."""
    return ledger["failures"].bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledgers: DataFrame, policy: str = "v1", ledger: str = "ledger") -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that no other rule rejects."""
    bits = {name: bit for name, bit in _bits().items() if name in POLICIES[policy]}
    failed = F.col(ledger)["failures"].bitwiseAND(F.lit(mask(policy)))
    counts = ledgers.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("bigint").alias("bit")) for name, bit in bits.items()])).alias("r")
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("failed", "n", rule).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this")))

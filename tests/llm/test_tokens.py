"""Ids kept by word equal those of whole texts."""

import os
import random
import struct

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemsim.llm.tokens import encoder, token_ids

# Case, accents, marks and white space in combinations made up for the test.
TEXTS = ["", "  ", "<|ENDOFTEXT|> a", "x<|endoftext|>Y", "Don't I'LL 's", "caféx² œuvre Été, ß ẞ a_b 12ab", "你好 Hello世界", "ΑΣ İI ıK"]
SIGNS = "aAHéÉß 'sS<|>.,1ªº²Σİ世\n\x1c\x85\xa0̱́̈"


def test_ids_by_word_equal_those_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole, by_word, r = Tokenizer.from_str(definition), encoder(definition), random.Random(11)
    for text in TEXTS + ["".join(r.choices(SIGNS, k=12)) for _ in range(5000)]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert by_word.encode(text) == struct.pack(f"<{len(ids)}I", *ids), ascii(text)


def test_ranks_take_any_run_of_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    text = "a<|endoftext|>" + " " * 1_500_000 + "word\n"
    (row,) = spark.range(1).select(token_ids(F.lit(text), f"{path}.tiktoken", 2).alias("ids")).collect()
    ids = Tokenizer.from_file(f"{path}.json").encode(text, add_special_tokens=False).ids + [2]
    assert row.ids == struct.pack(f"<{len(ids)}I", *ids)


def test_ids_stay_with_their_texts_when_they_leave_in_parts(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    monkeypatch.setattr("itemsim.llm.tokens.TEXTS_AT_ONCE", 3)
    texts = [None, *(f"text {n} " * (n % 4) for n in range(20))]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1).select("n", token_ids(F.col("text"), f"{path}.tiktoken", 2).alias("ids")).collect()
    whole = Tokenizer.from_file(f"{path}.json")
    for row in rows:
        ids = whole.encode(texts[row.n] or "", add_special_tokens=False).ids + [2]
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
    assert len(rows) == len(texts)

"""Token ids of whole texts.

A tokenizer is given by its file: JSON for the ``tokenizers`` library, or the
ranks of a byte-level vocabulary (``.tiktoken``) for ``tiktoken``, which gives the
same ids several times faster.  Beside the ranks lies the JSON of the same
vocabulary, for texts with more white space in a row than ``tiktoken`` can take.

Ids are held as bytes, 32 bits each, little-endian.  For ``tokenizers``, each worker
process keeps the ids of the words it has met.  Texts are divided where the
tokenizers of this kind divide them as well: before white space that follows a
word, and after a run of ASCII letters.  Such a run goes straight to the
tokenizer's model; everything else passes through the whole tokenizer.  Where a
tokenizer ignores case and white space, so do the words that are kept.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ID_BYTES = 4
CACHED_WORDS = 1 << 18
#: Texts whose ids leave a task together.
TEXTS_AT_ONCE = 256
_WORDS = re.compile(r" ?[A-Za-z]++(?![^\x00-\x7F])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+$")
#: Words in lower case without white space; a run of Latin letters ends where ASCII goes on.
_BARE_WORDS = re.compile(r"[a-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])|[\S\x1c-\x1f]+")
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: ``tiktoken`` fails on about 1,000,000 white-space characters in a row.
LONG_SPACE = 500_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
_encoders: dict[str, Encoder | RankEncoder] = {}


class Encoder(dict):
    """Ids by word; unknown words are encoded on first use.

    When full it starts anew, but takes over the words that turn up again.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        #: What the model sees of a plain word: with a mark for the space before it or not, in lower case or not.
        (spaced, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(" Ab"))
        self.space, self.lower = spaced[:-2], spaced[-2:] == "ab"
        #: What it sees of each letter of a bare word.
        letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
        self.letters = {ord(c): "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(c))) for c in letters}
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        if word in self.earlier:
            data = self[word] = self.earlier[word]
            return data
        letters = word.removeprefix(" ")
        if _PLAIN.fullmatch(letters):
            plain = (self.space if len(letters) < len(word) else "") + (letters.lower() if self.lower else letters).translate(self.letters)
            ids = [t.id for t in self.tokenizer.model.tokenize(plain)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = data = struct.pack(f"<{len(ids)}I", *ids)
        return data

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if self.lower and not self.space:
            lower = text.encode().lower().decode()  # ASCII letters only
            # Accents may compose with one case of a letter alone, and marks such as the end of a text keep their case.
            if all(unicodedata.is_normalized("NFC", t) for t in (text, lower)) and not any(m in lower for m in self.marks):
                return b"".join(map(self.__getitem__, _BARE_WORDS.findall(lower)))
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


class RankEncoder:
    """Byte-level encoding by ranks; the id after the last rank stands for the end-of-text mark."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    END_OF_TEXT = "<|endoftext|>"

    def __init__(self, definition: str, json: str):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in definition.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={self.END_OF_TEXT: len(ranks)})
        self.json = json

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The same vocabulary in ``tokenizers``."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.json)

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def encoder(definition: str, json: str = "") -> Encoder | RankEncoder:
    """This process's encoder for the contents of a tokenizer's file; ranks need the ``json`` of their vocabulary too."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition) if definition.lstrip().startswith("{") else RankEncoder(definition, json)
    return _encoders[definition]


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """The text's ids with ``end_id`` after them, as bytes; null is an empty text.

    The driver reads the tokenizer's files, so executors need no access to them.
    """
    name, kind = os.path.splitext(tokenizer_file)
    files = [tokenizer_file, f"{name}.json"] if kind == ".tiktoken" else [tokenizer_file]
    definitions = [Path(f).read_text(encoding="utf-8") for f in files]
    end = end_id.to_bytes(ID_BYTES, "little")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Ids leave the task part by part, so it never holds those of a whole batch."""
        of = encoder(*definitions)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                yield pa.array([of.encode(t.as_py() or "") + end for t in texts.slice(at, TEXTS_AT_ONCE)], pa.binary())

    # Catalyst repeats a deterministic function for every use of its column.
    return encode.asNondeterministic()(text)

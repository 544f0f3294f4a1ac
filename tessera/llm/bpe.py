"""Encoding and decoding whole texts with a byte-level BPE tokenizer.

A token never spans a change from a visible character to a space, so a text
is cut there and each different stretch is encoded once per task.  Stretches
that stay long, such as encoded data or runs of one symbol, are encoded as a
tree: their leaves as one parallel batch, then neighbours are joined by
encoding a window around the join again, and a wider one each time, until it
starts with the token the left side had there and ends with the token the
right side had.  A sequence of BPE tokens is the encoding of its text exactly
when each pair of neighbours is, so agreement at both ends proves the join.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tessera.llm.batches import small_batches, text_slices
from tessera.llm.columns import whole_text

# Unsplit text longer than this many characters is encoded as a tree.
LEAF = 512
# Different stretches of text remembered per task.
REMEMBERED = 150_000
# Texts are encoded and decoded in slices of about this many bytes, which bounds a worker's memory.
_SLICE_BYTES = 4_000_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
# Printable ASCII, line ends, and the Latin letters up to U+017F, which every Unicode version classes alike.
_PLAIN = re.compile("[\\n\\r\\t -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]*")
# How byte-level tokenizers split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def character_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


def token_table(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for, from the content of a tokenizer's JSON file."""
    content = json.loads(tokenizer)
    of_character = character_bytes()
    tokens = {i: bytes(of_character[c] for c in t) for t, i in content["model"]["vocab"].items() if all(c in of_character for c in t)}
    tokens |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]


def decode_tokens(table: list[bytes], ids: list[int]) -> str:
    """The text of the ids, special tokens included; bytes that form no character become U+FFFD."""
    return b"".join(map(table.__getitem__, ids)).decode(errors="replace")


class TextCodec:
    """Encodes and decodes texts; ``tokenizer`` is the content of a tokenizer's JSON file."""

    def __init__(self, tokenizer: str, leaf: int = LEAF):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        self.token_bytes = token_table(tokenizer)
        self.known: dict[str, bytes] = {}
        specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.specials = specials
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        # Where ids follow the order of the merges, a faster encoder gives the same ids for plain words.
        merges = json.loads(tokenizer)["model"]["merges"]
        vocabulary = self.tokenizer.get_vocab()
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        in_order = all(vocabulary[t] == 256 + n for n, t in enumerate(joined))
        ranks = {b: i for i, b in enumerate(self.token_bytes) if i < 256 + len(merges)}
        self.fast = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def _encode_word(self, word: str) -> list[int]:
        if self.fast and _PLAIN.fullmatch(word) and not self.special_pattern.search(word):
            return self.fast.encode_ordinary(word)
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _encode_plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring pieces of one unsplit stretch."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            window = b"".join(self.token_bytes[i] for i in a + b)
            whole = len(a) == len(left), len(b) == len(right)
            try:
                ids = self._encode_plain([window.decode()])[0]
            except UnicodeDecodeError:  # the window starts or ends inside a character
                ids = []
            if ids and (whole[0] or ids[0] == a[0]) and (whole[1] or ids[-1] == b[-1]):
                return left[: len(left) - len(a)] + ids + right[len(b) :]
            width = width * 2 + 1

    def encode_tree(self, text: str) -> list[int]:
        """Encode one long stretch that the tokenizer itself doesn't split."""
        parts = self._encode_plain([text[i : i + self.leaf] for i in range(0, len(text), self.leaf)])
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        return parts[0] if parts else []

    def encode_long(self, text: str) -> list[int]:
        """Encode text without a cut at a space: special tokens and split stretches first, then trees."""
        ids: list[int] = []
        for piece in re.split(f"({self.special_pattern.pattern})", text):
            if piece in self.specials:
                ids.append(self.specials[piece])
                continue
            short: list[str] = []
            for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
                stretch = piece[a:b]
                if b - a > self.leaf:
                    for part in self._encode_stretches(short):
                        ids += part
                    short = []
                    ids += self.encode_tree(stretch)
                else:
                    short.append(stretch)
            for part in self._encode_stretches(short):
                ids += part
        return ids

    def _encode_stretches(self, stretches: list[str]) -> list[list[int]]:
        return self._encode_plain(stretches) if stretches else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        cut = [
            _CUT.split(t) if _SPACE_AFTER_SPACE.search(t) else [(p := t.split(" "))[0], *[" " + w for w in p[1:]]]
            for t in texts
        ]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for words in cut for w in words if w not in self.known})
        for w in new:
            if len(w) <= self.leaf:
                self.known[w] = array("i", self._encode_word(w)).tobytes()
        long = {w: np.array(self.encode_long(w), np.int32).tobytes() for w in new if len(w) > self.leaf}
        find = self.known.__getitem__ if not long else lambda w: long[w] if w in long else self.known[w]
        return [b"".join(map(find, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        return decode_tokens(self.token_bytes, ids)


@functools.lru_cache(maxsize=1)
def _codec(tokenizer: str) -> TextCodec:
    """One codec for each worker process, so later tasks find what earlier ones remembered."""
    return TextCodec(tokenizer)


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column; NULL counts as empty and gives no ids.

    Special tokens written out in a text become their own ids, none are added.
    An input column named like ``ids`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in small_batches(batches):
            packed = codec.encode(batch.column("__text").to_pylist())
            ends = np.cumsum([0, *[len(p) // 4 for p in packed]])
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            keep = [n for n in batch.schema.names if n != "__text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in keep], lists.cast(pa.list_(pa.int32()))], [*keep, ids])

    kept = [c for c in df.columns if c != ids]
    schema = StructType([*[df.schema[c] for c in kept], StructField(ids, ArrayType(IntegerType()))])
    return df.select(*kept, whole_text(F.col(text)).alias("__text")).mapInArrow(run, schema)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for; NULL gives the empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(tokenizer)
        for batch in small_batches(batches):
            decoded = pa.array([decode_tokens(table, x or ()) for x in batch.column(ids).to_pylist()], pa.string())
            keep = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in keep], decoded], [*keep, text])

    kept = [c for c in df.columns if c != text]
    schema = StructType([*[df.schema[c] for c in kept], StructField(text, StringType())])
    return df.select(*kept).mapInArrow(run, schema)


def checked_ids(text: Column, tokenizer_file: str) -> Column:
    """A struct of a text's ``token_ids`` and whether decoding them gives the text back (``restored``).

    One worker encodes, decodes and compares, so a text reaches Python once
    and only its ids return.  NULL counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    @arrow_udf("struct<token_ids: array<int>, restored: boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokenizer)
        for texts in batches:
            packed, restored = [], []
            for part in text_slices(texts, _SLICE_BYTES):
                values = texts[part.start : part.stop].to_pylist()
                found = codec.encode(values)
                restored += [codec.decode(np.frombuffer(p, np.int32).tolist()) == t for p, t in zip(found, values)]
                packed += found
            ends = np.cumsum([0, *[len(p) // 4 for p in packed]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    return run(whole_text(text))

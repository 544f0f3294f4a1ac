"""Token ids of whole texts under a BPE tokenizer with word ends.

Such a tokenizer lower-cases text, drops white space and merges the letters of
each word; its last letter has a mark of its own.  Words never merge with
each other, so every different one is encoded once per task.  Plain words go
through a faster encoder with the same merges, all others through the
tokenizer itself.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tessera.llm.batches import text_slices
from tessera.llm.bpe import character_bytes
from tessera.llm.columns import whole_text

# Different words remembered per task.
REMEMBERED = 400_000
# Texts are encoded in slices of about this many bytes, which bounds a worker's memory.
_SLICE_BYTES = 1_000_000
_WORD_END = "</w>"
# Ends each piece for the faster encoder; plain words don't hold it.
_END = "\0"
# Printable ASCII, line ends, and the Latin letters up to U+017F, which every Unicode version classes alike.
_PLAIN = re.compile("[\\n\\r\\t -~À-ÖØ-öø-ſ]*")
# The pieces of lower-case plain words: contractions, letters, single digits, other signs.  A NEXT stands between words.
_NEXT = "\x01"
_PIECES = re.compile(rf"{_NEXT}|'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w{_NEXT}]|_)+")


def _merged(token: str, ranks: dict[str, int]) -> int:
    """How many symbols are left of a token's letters after all merges that apply to them."""
    letters = token.removesuffix(_WORD_END) or token
    symbols = list(letters)
    if letters != token:
        symbols[-1] += _WORD_END
    while len(symbols) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if rank == len(ranks):
            break
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return len(symbols)


def merge_ranks(tokenizer: str) -> dict[bytes, int]:
    """The id of each token's bytes, for the faster encoder; empty where ids don't follow the merges.

    Tokens that the merges never form from their own letters are left out.
    """
    content = json.loads(tokenizer)
    model, added = content["model"], {t["content"] for t in content["added_tokens"]}
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in added}
    first = len(vocabulary) - len(joined)
    if model["end_of_word_suffix"] != _WORD_END or any(vocabulary[t] != first + n for n, t in enumerate(joined)):
        return {}
    ranks = {t: n for n, t in enumerate(joined)}
    of_character, out = character_bytes(), {}
    for token, i in vocabulary.items():
        if _merged(token, ranks) == 1:
            letters = token.removesuffix(_WORD_END) or token
            out[bytes(of_character[c] for c in letters) + (_END.encode() if letters != token else b"")] = i
    return out


def id_type(tokenizer: str) -> str:
    """How ids are packed: little-endian unsigned numbers of 16 bits where all ids fit, else of 32 bits."""
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


class WordCodec:
    """Encodes texts; ``tokenizer`` is the content of a tokenizer's JSON file."""

    def __init__(self, tokenizer: str, ranks: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.dtype(id_type(tokenizer))
        self.fast = None
        if ranks:
            self.fast = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
            self.next = ranks[(_NEXT + _END).encode()]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        # Most words are printable ASCII, which is quicker to tell than whether they match.
        plain = [w for w in words if w.isascii() and w.isprintable() or _PLAIN.fullmatch(w)] if self.fast else []
        joined = _NEXT.join(plain)
        if any(s in joined for s in self.specials):
            plain = [w for w in plain if not any(s in w for s in self.specials)]
            joined = _NEXT.join(plain)
        if plain:
            ids = self.fast.encode_to_numpy(_END.join([*_PIECES.findall(joined.lower()), ""]))
            packed, size = ids.astype(self.id_type).tobytes(), self.id_type.itemsize
            ends = np.append(np.flatnonzero(ids == self.next), len(ids)) * size
            starts = np.append(0, ends[:-1] + size)
            self.known.update(zip(plain, [packed[a:b] for a, b in zip(starts.tolist(), ends.tolist())]))
        others = [w for w in words if w not in self.known]
        for word, encoding in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, self.id_type).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as :func:`id_type` tells."""
        cut = [t.split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


@functools.lru_cache(maxsize=1)
def _codec(tokenizer: str, ranks: tuple[tuple[bytes, int], ...]) -> WordCodec:
    """One codec for each worker process."""
    return WordCodec(tokenizer, dict(ranks))


def packed_ids(text: Column, tokenizer: str, end: int | None = None) -> Column:
    """A text's ids, packed as :func:`id_type` tells, then the id ``end`` if given.

    ``tokenizer`` is the content of a tokenizer's JSON file.  NULL counts as
    empty.  Special tokens written out in a text become their own ids.
    """
    ranks = tuple(merge_ranks(tokenizer).items())
    last = b"" if end is None else np.array([end], id_type(tokenizer)).tobytes()

    @arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokenizer, ranks)
        for texts in batches:
            packed: list[bytes] = []
            for part in text_slices(texts, _SLICE_BYTES):
                packed += [p + last for p in codec.encode(texts[part.start : part.stop].to_pylist())]
            yield pa.array(packed, pa.binary())
        # The worker lives on; its memory serves other stages.
        codec.known.clear()

    return run(whole_text(text))

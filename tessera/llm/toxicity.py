"""Toxicity scores from a small recurrent network, trained in numpy and run over every window.

A text is read as words.  Each word enters as two learned vectors: one for the
word and one from its characters, the sum over its six-byte pieces, so
unseen words built from telling pieces are recognised.  A bidirectional gated
recurrent network reads overlapping windows of 40 words; attention
pools each window's states into one score.  A text scores as high as its worst
window, so a long clean text can't dilute a toxic passage.

Training uses a bounded sample of labelled texts.  Word and piece vectors start
from how much more often they occur in toxic texts; then, in turns, the
network picks each text's highest windows and learns from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.columns import whole_text
from tessera.llm.windows import BYTE_VALUES, Rolling, expanded

WINDOW = 40
STRIDE = WINDOW // 2
PIECE = 6  # bytes, with signs for the start and end of a word; a shorter word is one piece
# Words and pieces get a vector of their own when the training texts have them after this many different words.
LEAST_NEIGHBOURS = 4
SIZE = 4  # of each of the two vectors of a word
HIDDEN = 8  # states of each direction
# Labelled texts used for training at most, and the longest of them in characters, unless told otherwise.
TRAINING_TEXTS = 3_000
TRAINING_CHARS = 50_000
REMEMBERED_WORDS = 120_000
# What surrounds a word but doesn't belong to it: ASCII characters other than letters.
_AROUND = "".join(map(chr, [*range(65), *range(91, 97), *range(123, 128)]))


def pieces_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all pieces of some words, and the word that each belongs to."""
    marked = [f"^{w}$".encode().ljust(PIECE, b"$") for w in words]
    content = np.frombuffer(b"".join(marked), np.uint8)
    ends = np.cumsum([len(m) for m in marked])
    hashes = Rolling(BYTE_VALUES[content]).grams(PIECE)
    owner = np.searchsorted(ends, np.arange(len(hashes)), "right")
    whole = np.arange(len(hashes)) + PIECE <= ends[owner] if len(hashes) else np.zeros(0, bool)
    return hashes[whole], owner[whole]


def bare(word: str) -> str:
    """A word in lower case without the signs around it."""
    return word.strip(_AROUND).lower()


def window_starts(words: int) -> range:
    """Starts of overlapping windows that cover every word."""
    return range(0, max(1, words - WINDOW + STRIDE), STRIDE)


BOTH = 2 * HIDDEN
# Which columns of a gate belong to the forward direction, and which pairs of states see each other.
_FORWARD = (np.arange(BOTH) < HIDDEN).astype(np.float32)
_OWN = np.tile(np.equal.outer(_FORWARD, _FORWARD), 3).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Vocabulary:
    """Numbers for the different words met, with their rows in the two vector tables.

    Row 0 stands for anything without a vector of its own.  ``piece_keys`` are
    sorted hashes; a piece's row is its place among them, from 1 on.
    """

    def __init__(self, word_rows: dict[str, int], piece_keys: np.ndarray) -> None:
        self.word_rows, self.piece_keys = word_rows, piece_keys
        self.number: dict[str, int] = {"": 0}
        self.words = np.zeros(1, np.int64)
        self.pieces = np.zeros(0, np.int64)
        self.piece_ends = np.zeros(1, np.int64)

    def add(self, words: list[str]) -> None:
        letters = [bare(w) for w in words]
        self.number.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.words = np.append(self.words, np.array([self.word_rows.get(w, 0) for w in letters], np.int64))
        hashes, owner = pieces_of(letters)
        place = np.searchsorted(self.piece_keys, hashes)
        known = np.append(self.piece_keys, np.uint64(0))[place] == hashes
        self.pieces = np.append(self.pieces, place[known] + 1)
        counts = np.bincount(owner[known], minlength=len(words))
        self.piece_ends = np.append(self.piece_ends, self.piece_ends[-1] + np.cumsum(counts))

    def numbers(self, words: list[str]) -> np.ndarray:
        if new := [w for w in dict.fromkeys(words) if w not in self.number]:
            self.add(new)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def pieces_in(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece rows of some words, and for each the place of its word in ``used``."""
        starts = np.append(0, self.piece_ends)[used]
        counts = self.piece_ends[used] - starts
        return self.pieces[expanded(starts, counts)], np.repeat(np.arange(len(used)), counts)

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows, 0 where a text ends early, and each window's text."""
        words = [t.split() for t in texts]
        together = self.numbers([w for text in words for w in text])
        numbered = np.split(together, np.cumsum([len(w) for w in words])[:-1])
        counts = np.array([len(window_starts(len(n))) for n in numbered], np.int64)
        flat = np.concatenate([*numbered, np.zeros(1, np.int64)])
        sizes = np.array([len(n) for n in numbered], np.int64)
        owner = np.repeat(np.arange(len(texts)), counts)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        place = start[:, None] + np.arange(WINDOW)
        inside = place < sizes[owner][:, None]
        return np.where(inside, flat[np.where(inside, place + (np.cumsum(sizes) - sizes)[owner][:, None], 0)], 0), owner


@dataclass
class ToxicityModel:
    """The network's arrays, both directions side by side, and the rows of words and pieces."""

    word_rows: dict[str, int]
    piece_keys: np.ndarray
    arrays: dict[str, np.ndarray]

    @classmethod
    def start(cls, word_rows: dict[str, int], piece_keys: np.ndarray, seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)

        def some(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        # At first every state follows the evidence that starts each vector, attention looks for high
        # states and these raise the score: the network begins as a detector of telling words.
        enter = some(2 * SIZE, 3 * BOTH, scale=0.1)
        enter[[0, SIZE], 2 * BOTH :] += 0.5
        enter_bias = np.repeat([1.0, 0.0, -1.5], BOTH).astype(np.float32)
        return cls(
            word_rows,
            piece_keys,
            {
                "word": some(len(word_rows) + 1, SIZE, scale=0.05),
                "piece": some(len(piece_keys) + 1, SIZE, scale=0.05),
                "enter": enter,
                "enter_bias": enter_bias,
                "again": some(BOTH, 3 * BOTH, scale=0.1) * _OWN,
                "look": 1.0 + some(BOTH, scale=0.1),
                "out": 0.3 + some(BOTH, scale=0.1),
                "bias": np.full(1, -1.0, np.float32),
            },
        )

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.word_rows, self.piece_keys)

    def word_vectors(self, vocabulary: Vocabulary, used: np.ndarray) -> np.ndarray:
        """Each word's own vector beside the sum of its pieces'."""
        rows, owner = vocabulary.pieces_in(used)
        pieces = self.arrays["piece"][rows]
        sums = [np.bincount(owner, pieces[:, k], len(used)) for k in range(SIZE)]
        return np.column_stack([self.arrays["word"][vocabulary.words[used]], *sums]).astype(np.float32)

    def entering(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's share of the gates where the forward and where the backward direction reads it."""
        gates = vectors @ self.arrays["enter"] + self.arrays["enter_bias"]
        forward = np.tile(_FORWARD, 3)
        return gates * forward, gates * (1 - forward)

    def forward(self, windows: np.ndarray, entering: tuple[np.ndarray, np.ndarray], keep: bool = False):
        """One logit per window; with ``keep`` also what :meth:`backward` needs."""
        a, n, d = self.arrays, len(windows), BOTH
        columns = np.ascontiguousarray(windows.T)
        real = (columns > 0).astype(np.float32)
        full = bool(real.all())
        state = np.zeros((n, d), np.float32)
        states = np.empty((WINDOW, n, d), np.float32)
        steps = []
        for t in range(WINDOW):
            last = WINDOW - 1 - t
            seen = entering[0][columns[t]]
            seen += entering[1][columns[last]]
            turn = state @ a["again"]
            gates = seen[:, : 2 * d]
            gates += turn[:, : 2 * d]
            gates = _sigmoid(gates)
            update, reset = gates[:, :d], gates[:, d:]
            new = np.tanh(seen[:, 2 * d :] + reset * turn[:, 2 * d :])
            # Words past the end leave the state as it is.
            on = 1.0 if full else np.outer(real[t], _FORWARD) + np.outer(real[last], 1 - _FORWARD)
            if keep:
                steps.append((state, turn[:, 2 * d :], update, reset, new, on))
            state = state + update * on * (new - state)
            states[t] = state
        read = np.concatenate([states[:, :, :HIDDEN], states[::-1, :, HIDDEN:]], axis=-1)
        weight = np.tanh(read) @ a["look"] + (real - 1) * 1e4
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, read)
        logits = pooled @ a["out"] + a["bias"][0]
        return (logits, (columns, steps, read, weight, pooled)) if keep else logits

    def backward(self, vectors: np.ndarray, kept, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the network and of the word vectors, given the logits' slopes."""
        a, d = self.arrays, BOTH
        columns, steps, read, weight, pooled = kept
        grads = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * a["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, read)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        squashed = np.tanh(read)
        grads["look"] = np.einsum("tn,tnh->h", d_weight, squashed)
        d_read = weight[..., None] * d_pooled + d_weight[..., None] * a["look"] * (1 - squashed**2)
        d_again = np.zeros_like(a["again"])
        d_gates = np.zeros((len(vectors), 3 * d), np.float32)
        forward = np.tile(_FORWARD, 3)
        d_state = np.zeros(pooled.shape, np.float32)
        for t in reversed(range(WINDOW)):
            last = WINDOW - 1 - t
            state, turn, update, reset, new, on = steps[t]
            d_state = d_state + np.hstack([d_read[t, :, :HIDDEN], d_read[last, :, HIDDEN:]])
            d_new = d_state * update * on * (1 - new**2)
            d_update = d_state * on * (new - state) * update * (1 - update)
            d_reset = d_new * turn * reset * (1 - reset)
            d_turn = np.hstack([d_update, d_reset, d_new * reset])
            d_seen = np.hstack([d_update, d_reset, d_new])
            d_again += state.T @ d_turn
            np.add.at(d_gates, columns[t], d_seen * forward)
            np.add.at(d_gates, columns[last], d_seen * (1 - forward))
            d_state = d_state * (1 - update * on) + d_turn @ a["again"].T
        grads["again"] = d_again * _OWN
        grads["enter"] = vectors.T @ d_gates
        grads["enter_bias"] = d_gates.sum(axis=0)
        return grads, d_gates @ a["enter"].T

    def scores(self, windows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """One logit per window."""
        return _by_words(windows, vocabulary, self, lambda local, vectors: self.forward(local, self.entering(vectors)))

    def highest(self, texts: list[str], vocabulary: Vocabulary) -> np.ndarray:
        """Each text's highest logit over all of its windows."""
        windows, owner = vocabulary.windows(texts)
        return np.maximum.reduceat(self.scores(windows, vocabulary), np.searchsorted(owner, np.arange(len(texts))))


def _by_words(windows: np.ndarray, vocabulary: Vocabulary, model: ToxicityModel, value) -> np.ndarray:
    """``value(windows, vectors)`` of all windows, a few at a time with the vectors of their words only."""
    out = []
    for i in range(0, len(windows), 2048):
        part = windows[i : i + 2048]
        used, local = np.unique(np.append(part, 0), return_inverse=True)
        out.append(value(local[:-1].reshape(part.shape), model.word_vectors(vocabulary, used)))
    return np.concatenate(out)


def _evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How much more often things occur in toxic texts, as a smoothed log ratio; counts are (clean, toxic)."""
    share = totals / totals.sum()
    clean, toxic = np.log((counts + 4 * share) / totals).T
    return toxic - clean


def _telling(texts: list[str], toxic: np.ndarray) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """Rows and evidence of the words and of the pieces that are frequent enough.

    A word counts once for each different word before it, so the copies of one
    passage count like the passage itself.
    """
    number: dict[str, int] = {}
    pairs: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for text, label in zip(texts, toxic):
        found = np.array([number.setdefault(w, len(number)) for w in map(bare, text.split())], np.int64)
        pairs[int(label)].append(np.unique((np.append(-1, found[:-1]) + 1 << 32) + found))
    size = len(number)
    counts = np.column_stack([np.bincount(np.unique(np.concatenate(p)) & 0xFFFFFFFF, minlength=size) for p in pairs])
    totals = counts.sum(axis=0) + 1
    words = list(number)
    kept = [i for i in np.flatnonzero(counts.sum(axis=1) >= LEAST_NEIGHBOURS).tolist() if words[i]]
    hashes, owner = pieces_of(words)
    keys, place = np.unique(hashes, return_inverse=True)
    of_piece = np.column_stack([np.bincount(place, counts[owner, k], len(keys)) for k in range(2)])
    often = of_piece.sum(axis=1) >= LEAST_NEIGHBOURS
    return (
        {words[i]: n for n, i in enumerate(kept, 1)},
        keys[often],
        np.append(0, _evidence(counts[kept], totals)),
        np.append(0, _evidence(of_piece[often], totals)),
    )


def train(texts: list[str], toxic: np.ndarray, turns: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit the network to labelled texts.  With texts of one kind only, every score follows that kind."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        model = ToxicityModel.start({}, np.zeros(0, np.uint64), seed)
        model.arrays["out"][:] = 0
        model.arrays["bias"][:] = 3 if toxic.any() else -3
        return model
    word_rows, piece_keys, word_evidence, piece_evidence = _telling(texts, toxic)
    model = ToxicityModel.start(word_rows, piece_keys, seed)
    arrays = model.arrays
    arrays["word"][:, 0], arrays["piece"][:, 0] = word_evidence, piece_evidence / 2
    vocabulary = model.vocabulary()
    windows, owner = vocabulary.windows(texts)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))

    rng = np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in arrays.items()}
    step = 0
    # Before the network has learned anything, a window is as telling as its most telling words.
    scores = _by_words(windows, vocabulary, model, lambda w, v: np.sort((v[:, 0] + v[:, SIZE])[w], axis=1)[:, -2:].sum(axis=1))
    for turn in range(turns):
        if turn:
            scores = model.scores(windows, vocabulary)
        order = np.lexsort((-scores, owner))
        rank = np.arange(len(order)) - edges[owner[order]]
        # A toxic text is sure to be toxic in its highest window, a clean one is clean in all of them.
        chosen = order[(rank == 0) | ((rank < 2) & ~toxic[owner[order]])]
        for _ in range(2):
            chosen = rng.permutation(chosen)
            for i in range(0, len(chosen), 256):
                step += 1
                picked = chosen[i : i + 256]
                grads = _gradients(model, windows[picked], toxic[owner[picked]], vocabulary)
                for name, grad in grads.items():
                    mean, square = moments[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    rate = (0.001 if name in ("word", "piece") else 0.01) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    arrays[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    return model


def _gradients(model: ToxicityModel, windows: np.ndarray, toxic: np.ndarray, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """The slope of the mean log loss of some windows in every array of the model."""
    used, local = np.unique(np.append(windows, 0), return_inverse=True)
    vectors = model.word_vectors(vocabulary, used)
    logits, kept = model.forward(local[:-1].reshape(windows.shape), model.entering(vectors), keep=True)
    slope = ((_sigmoid(logits) - toxic) / len(windows)).astype(np.float32)
    grads, d_vectors = model.backward(vectors, kept, slope)
    for name in ("word", "piece"):
        grads[name] = np.zeros_like(model.arrays[name])
    np.add.at(grads["word"], vocabulary.words[used], d_vectors[:, :SIZE])
    rows, owner = vocabulary.pieces_in(used)
    np.add.at(grads["piece"], rows, d_vectors[owner, SIZE:])
    return grads


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most: int = TRAINING_TEXTS,
    longest: int = TRAINING_CHARS,
) -> ToxicityModel:
    """Train on at most ``most`` labelled texts of up to ``longest`` characters, chosen by the hash of their id.

    ``labels`` holds ``id`` and a label above 0 for toxic texts; rows without a
    label don't take part.  The two limits bound what the driver receives.
    Scoring reads texts of any length whole.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(id).alias("__id"), (F.col(label) > 0).alias("__toxic"))
        .orderBy(F.xxhash64("__id"), "__id", "__toxic")
        .limit(most)
    )
    content = whole_text(F.col(text))
    sample = (
        docs.where(F.char_length(content) <= longest)
        .join(F.broadcast(chosen), F.col(id) == F.col("__id"))  # at most `most` rows
        .select("__id", content.alias("text"), "__toxic")
        .limit(most)
        .collect()
    )
    sample.sort(key=lambda r: (r["__id"], r.text))
    return train([r.text for r in sample], np.array([r["__toxic"] for r in sample], bool))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each text: that of its worst window.  NULL counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = shared.value.vocabulary()
        for texts in batches:
            values, found = texts.tolist(), [np.zeros(0)]
            for i in range(0, len(values), 250):
                if len(vocabulary.words) > REMEMBERED_WORDS:
                    vocabulary = shared.value.vocabulary()
                found.append(shared.value.highest(values[i : i + 250], vocabulary))
            yield pd.Series(_sigmoid(np.concatenate(found).astype(float)))

    return score(whole_text(text))

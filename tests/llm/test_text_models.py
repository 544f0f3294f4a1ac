"""Tokenizing, fingerprints and toxicity scores: exact round trips and held-out texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tessera.llm import toxicity as tox
from tessera.llm.bpe import TextCodec, decode_ids, encode_texts
from tessera.llm.prefix_hash import PrefixHashes, fingerprint_likeness, text_fingerprints

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no byte_bpe_50k.json")


@needs_tokenizer
def test_codec_matches_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as f:
        codec = TextCodec(f.read(), leaf=16)  # so small that trees form in most texts
    pieces = ["a", "th", "e", "1", "23", " ", "  ", "\n", "'s", "é", "漢字", "😀", "%%%", "<|endoftext|>", "\x1c", "I'm", "\r\n", "\x00"]
    rng = random.Random(3)
    texts = ["", " ", "a" * 700, "=" * 333, "漢" * 99, "ab" * 200]
    texts += ["".join(rng.choices(rng.sample(pieces, rng.choice([2, 6, 18])), k=rng.randint(0, 150))) for _ in range(800)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([2, 5, 26])], k=rng.randint(0, 400))) for _ in range(300)]
    for text, packed in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(packed, np.int32).tolist()
        assert ids == codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    assert codec.decode([220, 199, 30000, 201]) == codec.tokenizer.decode([220, 199, 30000, 201], skip_special_tokens=False)


@needs_tokenizer
def test_tokenized_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "two words", "z")], "doc_id long, text string, ids string")
    out = decode_ids(encode_texts(df, TOKENIZER), TOKENIZER).orderBy("doc_id").collect()
    assert [(r.decoded, len(r.token_ids), r.ids) for r in out] == [("", 0, "x"), ("", 0, "y"), ("two words", 2, "z")]


def test_common_extensions():
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 2, 400)
    symbols[200:260] = symbols[20:80]
    hashes = PrefixHashes(symbols)
    a, b = rng.integers(0, 400, 300), rng.integers(0, 400, 300)
    a[0], b[0] = 20, 200
    want = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < 400 and symbols[i + n] == symbols[j + n]:
            n += 1
        want.append(n)
    assert hashes.common_extension(a, b).tolist() == want
    assert want[0] >= 60


def test_fingerprints():
    text = "".join(random.Random(5).choices("abc é漢", k=5000))
    edits = {"same": text, "tail": text[:4000] + "x" * 1000, "head": "new start " + text, "middle": text[:2000] + "?" + text[2001:], "other": text[::-1], "empty": ""}
    prints = dict(zip(edits, text_fingerprints(list(edits.values()))))
    like = {k: fingerprint_likeness(prints["same"], p) for k, p in prints.items()}
    assert prints["same"] == text_fingerprints(["x", text])[1]
    assert like["same"] == 1 and like["other"] < 0.1 and like["empty"] == 0
    assert 0.7 < like["tail"] <= 0.8 and like["head"] > 0.9 and 0.9 < like["middle"] < 1
    assert fingerprint_likeness(*text_fingerprints(["", ""])) == 1
    assert fingerprint_likeness(*text_fingerprints(["a", "b"])) == 0


def test_likeness_counts_what_lies_between_edits():
    rng = random.Random(8)
    for size in (1000, 4090, 30000):
        text = "".join(rng.choices("abcdefgh ", k=size))
        ends = "?" + text[1:-1] + "?"
        longer = "A new title. " + text + " And a footer."
        spread = "".join("?" if i % (size // 4) == 9 else c for i, c in enumerate(text))
        other = "".join(rng.choices("abcdefgh ", k=size))
        first, *prints = text_fingerprints([text, ends, longer, spread, other])
        like = [fingerprint_likeness(first, p) for p in prints]
        assert like == [fingerprint_likeness(p, first) for p in prints]
        assert min(like[:2]) > 0.7 and 0.4 < like[2] < 1 and like[3] < 0.05
    # However regular a text is, its fingerprint stays short.
    assert max(len(p) for p in text_fingerprints(["a" * 9000, "ab " * 5000, "", "a"])) < 1200


def made_up_texts(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Texts made up for this test; every fifth holds two words of abuse somewhere."""
    rng = random.Random(seed)
    syllables = ["ta", "re", "mo", "li", "ne", "so", "ku", "va"]
    texts, toxic = [], []
    for i in range(n):
        found = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
        if i % 5 == 0:
            for _ in range(2):
                found[rng.randrange(len(found))] = rng.choice(["Idiot!", "scum", "moron,", "zzgrub" + rng.choice(syllables)])
        texts.append(" ".join(found))
        toxic.append(i % 5 == 0)
    return texts, np.array(toxic)


def test_toxicity_on_held_out_texts():
    model = tox.train(*made_up_texts(300, 1))
    texts, toxic = made_up_texts(200, 2)
    found = model.highest(texts, model.vocabulary()) > np.log(0.3 / 0.7)
    assert found[toxic].mean() > 0.9
    assert found[~toxic].mean() < 0.05


def test_gradients_match_differences():
    texts, toxic = made_up_texts(40, 3)
    model = tox.train(texts, toxic, turns=1)
    model.arrays = {k: v.astype(float) for k, v in model.arrays.items()}
    vocabulary = model.vocabulary()
    windows, owner = vocabulary.windows(texts)
    grads = tox._gradients(model, windows, toxic[owner], vocabulary)

    def loss() -> float:
        logits = model.scores(windows, vocabulary)
        return float(np.mean(np.logaddexp(0, logits) - toxic[owner] * logits))

    for name in ("out", "look", "enter", "enter_bias", "again", "piece"):
        place = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        before = model.arrays[name][place]
        ends = []
        for step in (0.01, -0.01):
            model.arrays[name][place] = before + step
            ends.append(loss())
        model.arrays[name][place] = before
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(grads[name][place], rel=0.05, abs=1e-4)


def test_toxicity_column(spark):
    texts, toxic = made_up_texts(60, 4)
    rows = [*enumerate(texts), (60, None), (61, ""), (62, "calm " * 3000 + "idiot scum moron")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(60, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", tox.toxicity(docs.text, tox.fit_toxicity(docs, labels)).alias("s")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[60] == scores[61] < 0.3 < scores[62]
    alone = tox.fit_toxicity(docs, labels.where("toxic = 0"))
    assert docs.select(tox.toxicity(docs.text, alone).alias("s")).where("s >= 0.3").count() == 0


def test_windows_and_pieces_leave_nothing_out():
    for words in (0, 1, 20, 40, 41, 60, 61, 1000):
        starts = tox.window_starts(words)
        covered = {w for s in starts for w in range(s, s + tox.WINDOW)}
        assert covered >= set(range(words)) and len(starts) >= 1
        assert all(b - a <= tox.WINDOW // 2 for a, b in zip(starts, starts[1:]))
    hashes, owner = tox.pieces_of(["a", "", "ab", "é", "longer"])
    assert set(owner) == {0, 1, 2, 3, 4} and len(set(hashes)) == len(hashes)

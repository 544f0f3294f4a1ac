"""The manifest, whitening and packing against plain Python, on small tables with odd rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.merkle import fold, manifest, row_digest, witness_digest
from tessera.llm.packing import pack, plan_packing
from tessera.llm.whitening import quantized, whiten
from tessera.llm.word_bpe import WordCodec, merge_ranks, packed_ids

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no word_bpe_49k.json")


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree over all leaves, and each leaf's siblings from the bottom up."""
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    siblings: list[list[str]] = [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k, (_, members) in enumerate(run):
                for m in members:
                    siblings[m] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((h(*[d for d, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], siblings


def test_manifest(spark):
    sizes = {None: 1, "": 16, "big": 4097, "b": 17, "é": 300, "a": 2}
    rows = [(n * 7 % 5000 if n % 50 else None, s, f"text {n}" if n % 9 else None) for s, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "tree long, root string, digest string").repartition(7)
    leaf = row_digest([F.col("tree"), F.col("root"), F.col("digest")])
    out = manifest(docs.select("tree", F.col("root").alias("place"), leaf.alias("leaf")), "leaf", "place", "tree")
    got = out.select("*", witness_digest(F.col("witness")).alias("proof"), fold(F.col("leaf"), F.col("witness")).alias("folded")).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, s, t in rows:
        groups[s].append((i is not None, i or 0, h(value(i), value(s), value(t))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    want = {
        (s, leaf, trees[s][0], root, h(*trees[s][1][i], *above[k]), root)
        for k, s in enumerate(order)
        for i, (*_, leaf) in enumerate(sorted(groups[s]))
    }
    assert len(got) == len(rows)
    assert {(r.place, r.leaf, r.subroot, r.root, r.proof, r.folded) for r in got} == want


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([("x", "s")], "leaf string, source string")
    assert [(r.subroot, r.root, r.witness) for r in manifest(one, "leaf", "source", "leaf").collect()] == [("x", "x", [])]
    assert manifest(one.limit(0), "leaf", "source", "leaf").collect() == []


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0]]
    rows = [*vectors, *vectors[:9] * 3, *odd]
    df = spark.createDataFrame(list(enumerate(rows)), "x long, v array<double>").repartition(4)
    got = whiten(df.select("x", F.lit(1).alias("row"), F.lit(2).alias("n"), quantized(F.col("v")).alias("q")), "q", 4)
    assert got.columns == ["x", "row", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = {(r.x, r.component): r for r in got.collect()}
    x = np.floor(64 * np.array(vectors + vectors[:9] * 3)).astype(int) + 1_000_000
    assert len(found) == 4 * len(x) and {c for _, c in found} == {1, 2, 3, 4}
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for c in range(1, 5):
        axis = directions[:, -c] / np.sqrt(values[-c])
        want = (x - fit.mean(0)) @ axis
        z = np.array([found[i, c].whitened for i in range(len(x))])
        assert np.allclose(z, want) or np.allclose(z, -want)
        assert found[0, c].explained == pytest.approx(values[-c] / values.sum())
    for i, row in enumerate(x.tolist()):
        r = found[i, 1]
        assert (r.n, r.deviation) == (60, sum((60 * v - s) ** 2 for v, s in zip(row, fit.sum(0).tolist())))
        assert r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, None)], "id long, x array<long>")
    assert whiten(same, "x").collect() == [] == whiten(same.limit(0), "x").collect()
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(5)], "id long, x array<long>")
    assert [r.component for r in whiten(line, "x").collect()] == [1] * 5


def check_sequences(pieces, window: int) -> None:
    """Sequences have no gaps and are full or as long as a power of two."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at and length > 0
            at += length
        assert at == window or at < window and at & (at - 1) == 0


def test_packing(spark):
    rng = random.Random(4)
    lengths = [0, 1, 1, 63, 64, 65, 128, 129, 1000] + [rng.choice([5, 40, 64, 30, 88, 127]) for _ in range(900)] + [33] * 400
    rows = [(n if n % 7 else 7, np.arange(n, n + size, dtype="<u4").tobytes()) for n, size in enumerate(lengths)]
    df = spark.createDataFrame([*rows, (None, None)], "number long, ids binary").repartition(6)
    pieces = pack(df, window=128).collect()
    check_sequences(pieces, 128)
    whole = defaultdict(dict)
    for p in pieces:
        first = int.from_bytes(p.ids[:4], "little")
        whole[first - p.start][p.start] = p
        assert len(p.ids) == 4 * p.length
    for n, size in enumerate(lengths):
        parts = [whole[n][start] for start in sorted(whole[n])]
        assert b"".join(p.ids for p in parts) == rows[n][1]
        assert all(p.total == size and p.number == rows[n][0] for p in parts)
    assert pack(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack(df, window=100)


def test_few_remainders_are_cut():
    """Far fewer than when all are laid end to end, which cuts about one at the end of each sequence."""
    rng = np.random.default_rng(5)
    lengths = np.clip(rng.lognormal(6, 1, 20_000).astype(int), 1, 2047)
    plan = plan_packing(np.bincount(lengths, minlength=2048), 2048)
    ordered = np.sort(lengths)
    assert plan.tokens == lengths.sum()
    assert sum(len(p) > 1 for p in plan.pieces(np.arange(len(ordered)), ordered)) < 0.2 * lengths.sum() / 2048


@needs_tokenizer
def test_word_ids(spark):
    with open(TOKENIZER, encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    codec = WordCodec(content, merge_ranks(content))
    assert codec.fast is not None
    words = [t.removesuffix("</w>") for t in tokenizer.get_vocab() if t.isascii()]
    rng = random.Random(6)
    pieces = ["A", "th", "E", "12", " ", "  ", "\n", "'S", "'ll", "É", "İ", "ŉ", "é", "漢字", "😀", "%_%", "<|endoftext|>", "<|", "\x1c", "\0", "\x01", "ß", "Σ"]
    texts = ["", " ", *words, *["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(2000)]]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([3, 26])], k=rng.randint(1, 30))) for _ in range(20_000)]
    for text, ids, want in zip(texts, codec.encode(texts), tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u2").tolist() == want.ids, text
    df = spark.createDataFrame([(None,), ("Two words",)], "text string")
    got = [np.frombuffer(r.ids, "<u2").tolist() for r in df.select(packed_ids(F.col("text"), content, end=1).alias("ids")).collect()]
    assert got == [[1], [*tokenizer.encode("two words", add_special_tokens=False).ids, 1]]


@needs_tokenizer
def test_many_different_words_stay_remembered():
    with open(TOKENIZER, encoding="utf-8") as f:
        content = f.read()
    codec = WordCodec(content, merge_ranks(content))
    codec.encode([" ".join(f"w{n}" for n in range(200_000))])
    codec.encode(["another"])
    assert {"w0", "w199999", "another"} <= codec.known.keys()

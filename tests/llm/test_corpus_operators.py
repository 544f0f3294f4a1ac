"""Corpus operators against plain Python on small texts, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.exact_dedup import drop_equal_texts, equal_text_groups
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.mixing import assign_copies, cycled_weights, mix
from tessera.llm.sharding import contiguous_shards
from tessera.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_pairs, text_fingerprint
from tessera.llm.sketches import seen_twice
from tessera.llm.substring_dedup import drop_repeated_substrings
from tessera.llm.window_dedup import drop_repeated_passages

WORD = re.compile("[^ \t-\r]+")
# Names that the operators use themselves or that could be taken for their columns.
SCHEMA = StructType(
    [StructField("doc_id", LongType()), StructField("text", StringType()), StructField("source", StringType())]
    + [StructField(n, StringType()) for n in ("id", "digest", "blocks", "start", "key", "bucket", "fingerprint")]
)


def words(seed: int, n: int) -> str:
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[: 2 + i % 7] for i in range(n))


def odd_texts() -> dict[int, str | None]:
    passage = words(1, 45)
    line = "A line that many of these documents have, word for word."
    texts = [None, "", " \t\n", "one", "ONE", "o n e", passage, passage, passage.replace(" ", "  "), passage + " more", "x " + passage]
    texts += [words(n, 30) + " " + passage + " " + words(n + 100, 25) for n in range(6)]
    texts += [f"{words(n + 200, 12)}\n {line.upper() if n % 2 else line}\t\n{words(n + 300, 5)}" for n in range(7)]
    texts += [f"{line}\n{line}\nend", "é" * 300 + " " + "漢字 " * 120, "é" * 300, "a" * 900, "ab " * 400, words(7, 6000)]
    texts += [passage[:150] + "é" + passage[150:], "\x1c split? \x85 no \xa0", "tail\n"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], *["same"] * 7) for i, t in odd_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def whole(texts) -> dict[int, str]:
    return {i: t or "" for i, t in texts.items()}


def test_equal_text_groups(docs):
    texts = whole(odd_texts())
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub("[ \t-\r]", "", t)].append(i)
    want = {}
    for ids in groups.values():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        want |= {i: (keep, len(ids), i == keep) for i in ids}
    # A digest of one bit must not merge different texts: the texts themselves are compared.
    for digest in (None, lambda c: F.crc32(c.cast("binary")) % 2):
        got = equal_text_groups(docs, **({"digest": digest} if digest else {})).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
        assert len(got) == len(texts)
    kept = drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, _, _ in want.values()})


def test_repeated_rows_leave_one(docs):
    assert drop_equal_texts(docs.union(docs)).count() == drop_equal_texts(docs).count()
    assert drop_near_duplicates(docs.union(docs)).count() == drop_near_duplicates(docs).count()


def test_equal_texts_without_ids(spark):
    rows = [(None, "alone"), (None, "a copy"), (7, "a copy"), (9, "a copy"), (None, "no id"), (None, "no  id"), (None, "noid")]
    rows += [(3, "longer without id"), (None, "longer  without id"), (5, "one id"), (5, "two texts")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = {(None, "alone"), (7, "a copy"), (None, "no  id"), (None, "longer  without id"), (5, "one id"), (5, "two texts")}
    got = [tuple(r) for r in drop_equal_texts(df).collect()]
    assert len(got) == len(want) and set(got) == want


def test_near_duplicates_without_or_with_repeated_ids(spark):
    a, b, c, d, e = (words(n, 60) for n in range(900, 905))
    rows = [(None, a), (None, b), (None, b), (None, c), (8, c), (4, c), (5, d), (5, e), (6, e)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = {(None, a), (None, b), (4, c), (5, d), (5, e)}
    got = [tuple(r) for r in drop_near_duplicates(df).collect()]
    assert len(got) == len(want) and set(got) == want
    groups = {(r.doc_id, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert groups == {(None, None), (None, 4), (8, 4), (4, 4), (5, 5), (6, 5)}


def brute_lines(texts: dict[int, str], min_docs: int) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


@pytest.mark.parametrize("sent_to_all", [0, 1000])
def test_shared_lines(docs, sent_to_all):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_shared_lines(docs, sent_to_all=sent_to_all).collect()}
    want = brute_lines(whole(odd_texts()), 5)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 5


def test_lines_of_rows_without_an_id_stay(spark):
    line = "A line that all of these rows have, letter for letter."
    rows = [(i, line) for i in (None, None, 1, 2, 3, 4)]
    four = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.n_dropped for r in drop_shared_lines(four).collect()} == {0}
    five = drop_shared_lines(four.union(spark.createDataFrame([(5, line)], "doc_id long, text string")))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in five.collect()) == [(0, 0), (0, 0), (1, 1), (2, 1), (3, 1), (4, 1), (5, 0)]


def test_second_filter_holds_all_that_occurs_twice(spark):
    numbers = [n * 0x9E3779B97F4A7C15 % 2**63 for n in range(5000)]
    df = spark.createDataFrame([(n,) for n in numbers + numbers[::5]], "n long").repartition(7)
    twice = seen_twice(df, lambda batch: batch.column("n").to_numpy().astype(np.uint64), 2, 21)
    found = twice.reached(np.array(numbers, np.uint64))
    assert found[::5].all() and found.sum() < 1100


def brute_passages(texts: dict[int, str], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i in sorted(texts):
        found = WORD.findall(texts[i])
        gone = [False] * len(found)
        for j in range(len(found) - window + 1):
            w = tuple(found[j : j + window])
            if w in seen:
                gone[j : j + window] = [True] * window
            seen.add(w)
        kept = [w for w, g in zip(found, gone) if not g]
        out[i] = len(found), len(found) - len(kept), " ".join(kept)
    return out


# A label that counts as crowded from two on sends every window on its own.
@pytest.mark.parametrize("crowded", [2, 4, 256])
def test_repeated_passages(docs, crowded):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(docs, crowded=crowded).collect()}
    want = brute_passages(whole(odd_texts()), 20)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 500


def brute_substrings(texts: dict[int, str], window: int) -> dict[int, tuple[int, int, int, bytes]]:
    content = {i: t.encode() for i, t in texts.items()}
    times = Counter(t[j : j + window] for t in content.values() for j in range(len(t) - window + 1))
    out = {}
    for i, t in content.items():
        gone = bytearray(len(t))
        for j in range(len(t) - window + 1):
            if times[t[j : j + window]] > 1:
                gone[j : j + window] = b"\1" * window
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = len(t), sum(gone), spans, bytes(a for a, b in zip(t, gone) if not b)
    return out


def test_passages_with_patterned_words_differ(spark):
    """Words of two letters in the Thue-Morse pattern, which polynomial hashes confuse, and rows without an id."""
    pattern = [bin(n).count("1") % 2 for n in range(1024)]
    long = ["".join("ab"[p ^ flip] for p in pattern) for flip in (0, 1)]
    rows = [(n, " ".join([words(9, 10), word, words(10, 9)])) for n, word in enumerate(long)]
    rows += [(-1, words(11, 30)), (None, words(11, 30)), (None, words(12, 30)), (7, words(12, 30))]
    got = {(r.doc_id, r.text): r.n_removed for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[row] for row in rows] == [0, 0, 30, 0, 0, 30]


@pytest.mark.parametrize("crowded", [2, 4, 256])
def test_repeated_substrings(docs, crowded):
    got = {
        r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))
        for r in drop_repeated_substrings(docs, crowded=crowded).collect()
    }
    want = brute_substrings(whole(odd_texts()), 200)
    assert got == want
    assert any(0 < n < size for size, n, _, _ in want.values())


def test_near_duplicates(docs):
    texts = whole(odd_texts())
    prints = {i: text_fingerprint(t, 3) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == prints
    assert prints[0] == 0


def test_near_pairs_find_every_distance(spark):
    from tessera.llm.simhash import near_pairs

    base = 0x0F1E2D3C4B5A6978
    values = [base] + [base ^ sum(1 << b for b in bits) for bits in ([0], [63], [1, 9], [7, 8, 9], [5, 30, 62], [1, 2, 3, 4], [60, 61, 62, 63, 0])]
    df = spark.createDataFrame([(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)], "id long, fingerprint long")
    for distance in (1, 3, 6):
        got = {frozenset((r.a, r.b)) for r in near_pairs(df, distance).collect()}
        want = {frozenset((i, j)) for i, a in enumerate(values) for j, b in enumerate(values) if i < j and (a ^ b).bit_count() <= distance}
        assert got == want


def test_contiguous_shards(docs):
    sized = docs.withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint") + 1)
    got = sorted(contiguous_shards(sized, 4, "size", ["doc_id"]).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, longest = sum(r.size for r in got), max(r.size for r in got)
    for shard in range(4):
        rows = [r for r in got if r.shard == shard]
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - total / 4) <= longest


def test_one_repeated_key_is_still_cut(spark):
    df = spark.range(1000).select(F.lit(5).alias("doc_id"), F.lit(10).cast("bigint").alias("size"))
    assert [r["count"] for r in contiguous_shards(df, 4, "size", ["doc_id"]).groupBy("shard").count().collect()] == [250] * 4


def test_mixing(spark):
    sizes = {"a": 40, "b": 7, "c": 25, None: 10}
    rows = [(n, s, 1 + (n * 7) % 30, "x") for n, s in enumerate(s for s, k in sizes.items() for _ in range(20 * k))]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, blocks string")
    weights = cycled_weights(df, "source", (3, 1, 2))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, None: 3}
    mixed = assign_copies(df, weights)
    got = mixed.collect()
    assert sorted(got) == sorted(assign_copies(df.repartition(7), weights).collect())
    words = {s: sum(r.size for r in got if r.source == s) for s in sizes}
    weight, target, left = {"a": 3, "b": 1, "c": 2, None: 3}, dict.fromkeys(sizes, 0.0), 1.5 * sum(words.values())
    while left > 1e-6:
        able = [s for s in sizes if target[s] < 2 * words[s]]
        share = left / sum(weight[s] for s in able)
        given = {s: min(share * weight[s], 2 * words[s] - target[s]) for s in able}
        for s in able:
            target[s] += given[s]
        left -= sum(given.values())
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {words[s]}
        assert own[0].target == pytest.approx(target[s])
        assert sum(r.size * len(r.copies) for r in own) == pytest.approx(target[s], abs=31)
    assert max(len(r.copies) for r in got) == 2
    per_shard = Counter()
    for r in got:
        for c in r.copies:
            per_shard[c.shard] += r.size
    assert sorted(per_shard) == list(range(8))
    # Shards draw equally many blocks, each with whole documents of 1 to 30 words.
    assert all(n == pytest.approx(sum(per_shard.values()) / 8, rel=0.25) for n in per_shard.values())
    rows_out = mix(mixed, df.columns)
    assert rows_out.columns == [*df.columns, "shard"]
    assert rows_out.count() == sum(len(r.copies) for r in got)


def test_empty_tables(empty):
    weights = cycled_weights(empty, "source", (3, 1, 2))
    sized = empty.withColumn("size", F.lit(1))
    for out in (
        equal_text_groups(empty), drop_equal_texts(empty), drop_shared_lines(empty), drop_repeated_passages(empty),
        drop_repeated_substrings(empty), near_duplicate_groups(empty), drop_near_duplicates(empty),
        contiguous_shards(sized, 3, "size", ["doc_id"]), assign_copies(sized, weights),
    ):
        assert out.count() == 0


def test_no_table_of_fingerprints_is_gathered_in_one_place(spark):
    fingerprints = spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint"))
    plan = near_pairs(fingerprints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

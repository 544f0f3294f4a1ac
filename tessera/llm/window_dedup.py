"""Removing passages that occurred before, found as repeated windows of words.

A count-min sketch, merged from all partitions, overestimates how often each
window of words occurs: it counts the window's label, which occurs at least as
often as the window.  Only windows whose estimate is two or more are sent to
a second pass, which groups them exactly and finds each one's first place.

Runs of windows travel together to the task of their label.  A label that is
counted too often for one task sends each window on its own instead, to the
task of the window; and as every batch only sends its first occurrence of a
window, no task ever receives a very common passage as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.batches import small_batches, text_slices
from tessera.llm.columns import whole_text
from tessera.llm.sketches import count_items, sketch_bits, table_bytes
from tessera.llm.windows import Rolling, expanded, label_runs, mixed, stretches

# Labels counted at least this often send their windows one by one.
CROWDED = 256
_SKETCH_ROWS = 2
# Texts are handled in slices of about this many bytes, which bounds a worker's memory.
_SLICE_BYTES = 1_500_000
# Bytes of the table, as stored, whose suspected windows are compared at once.
_BUCKET_BYTES = 4_000_000
# Stands for a missing id while windows are compared.
_NO_ID = -(1 << 63)
_PACKED = ["bucket", "ids", "starts", "lengths", "labels", "hashes"]
_PACKED_SCHEMA = "bucket int, ids binary, starts binary, lengths binary, labels binary, hashes binary"
_PLACES = ["id", "start", "length"]


class Words(NamedTuple):
    """Two independent hashes of every word of several texts, one after another, and each text's number of words.

    Labels come from the first and windows from the second, so windows that
    agree in both have 128 bits in common.
    """

    hashes: np.ndarray
    checks: np.ndarray
    lengths: np.ndarray


def hashed_words(texts: list[str]) -> Words:
    """Hash every word; words are runs of anything but ASCII white space."""
    words = [t.encode().split() for t in texts]
    digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(w) for of_text in words for w in of_text), np.uint64).reshape(-1, 2)
    return Words(digests[:, 0].copy(), digests[:, 1].copy(), np.array([len(w) for w in words], np.int64))


def drop_repeated_passages(
    df: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20, gram: int = 8, crowded: int = CROWDED
) -> DataFrame:
    """The input with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes when a window of ``window`` words that covers it occurred
    before: in a row with a smaller id, or earlier in the same text.  Kept
    words are joined by one space.  NULL and short texts lose nothing; rows
    repeated under one id are one document and don't remove each other.  Rows
    without an id come before all others and keep every word.
    ``id`` holds whole numbers.  Columns named like the three new ones are
    replaced.
    """
    docs = df.select(F.col(id).cast("bigint").alias("id"), whole_text(F.col(text)).alias("text"))
    # Tasks compare one bucket at a time, so what they hold doesn't grow with the table.
    buckets = min(1 << 30, 1 + table_bytes(docs) // _BUCKET_BYTES)

    def labels(batch: pa.RecordBatch) -> np.ndarray:
        texts, found = batch.column("text"), [np.zeros(0, np.uint64)]
        for part in text_slices(texts, _SLICE_BYTES):
            words = hashed_words(texts[part.start : part.stop].to_pylist())
            found.append(label_runs(Rolling(words.hashes), words.lengths, window, gram).labels)
        return np.concatenate(found)

    counted = df.sparkSession.sparkContext.broadcast(
        count_items(docs.select("text"), labels, _SKETCH_ROWS, sketch_bits(docs, 8), (2, crowded))
    )

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), _SLICE_BYTES):
                ids = batch.column("id")[part.start : part.stop].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                words = hashed_words(batch.column("text")[part.start : part.stop].to_pylist())
                yield from _pack_suspects(words, ids, counted.value, window, gram, buckets)

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket, batch.slice(n, 1)) for batch in batches for n, bucket in enumerate(batch.column("bucket").to_pylist()))
        for _, found in groupby(rows, key=lambda row: row[0]):
            yield from _later_windows(pa.Table.from_batches([row for _, row in found]))

    places = (
        docs.mapInArrow(suspects, _PACKED_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(first_places, "id bigint, start int, length int")
    )
    removed = places.groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("__runs"))

    new = ["n_words", "n_removed", "kept_text"]
    columns = [c for c in df.columns if c not in new]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, gone, kept = [], [], []
            for t, runs in zip(batch.column("__text").to_pylist(), batch.column("__runs").to_pylist()):
                words = t.encode().split()
                counts.append(len(words))
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["start"] for r in runs], 1)
                    np.add.at(change, [r["start"] + r["length"] + window - 1 for r in runs], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            names = [n for n in batch.schema.names if n not in ("__text", "__runs")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                [*names, *new],
            )

    schema = StructType(
        [df.schema[c] for c in columns]
        + [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    )
    joined = df.select(*columns, whole_text(F.col(text)).alias("__text"), F.col(id).cast("bigint").alias("__id")).join(
        removed.withColumnRenamed("id", "__id"), "__id", "left"
    )
    return joined.drop("__id").mapInArrow(rewrite, schema)


def _pack_suspects(
    words: Words, ids: np.ndarray, counted, window: int, gram: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """The windows that may occur again, as packed runs for the tasks that compare them."""
    rolling = Rolling(words.hashes)
    runs = label_runs(rolling, words.lengths, window, gram)
    runs = type(runs)(*[x[counted.reached(runs.labels)] for x in runs])
    if not len(runs.starts):
        return
    alone = np.repeat(counted.reached(runs.labels, 1), runs.lengths)
    windows = expanded(runs.starts, runs.lengths)
    run = np.repeat(np.arange(len(runs.starts)), runs.lengths)
    hashes = Rolling(words.checks).spans(windows, windows + window)
    text_starts = np.cumsum(words.lengths) - words.lengths
    owner = np.repeat(np.searchsorted(text_starts, runs.starts, "right") - 1, runs.lengths)
    # A text without words starts where the next one does; searchsorted has found the last of them.
    starts = windows - text_starts[owner]
    labels = runs.labels[run]
    # Windows that this slice has seen before need no comparison: their first place here is enough.
    later = _after_first(hashes, labels, ids[owner], starts)
    if later.any():
        w = np.flatnonzero(later)
        at, lengths = stretches(windows[w], run[w])
        none = pa.array([b""], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int(ids[owner[w[0]]]) % buckets], pa.int32()),
                *[pa.array([x.tobytes()], pa.binary()) for x in (ids[owner[w[at]]].astype(np.int64), starts[w[at]].astype(np.int32), lengths.astype(np.int32))],
                none,
                none,
            ],
            _PACKED,
        )
    w = np.flatnonzero(~later)
    at, lengths = stretches(windows[w], np.where(alone[w], w, run[w] - len(windows)))
    route = (mixed(np.where(alone[w[at]], hashes[w[at]], labels[w[at]])) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(route, kind="stable")
    at, lengths, route = at[order], lengths[order], route[order]
    moved = w[expanded(at, lengths)]
    begins = np.flatnonzero(np.diff(route, prepend=-1))
    ends = np.append(begins[1:], len(route))
    covered = np.concatenate([[0], np.cumsum(lengths)])
    columns: list[list[bytes]] = [[] for _ in range(5)]
    first = w[at]
    packed = (ids[owner[first]].astype(np.int64), starts[first].astype(np.int32), lengths.astype(np.int32), labels[first])
    for a, b in zip(begins, ends):
        for column, values in zip(columns, packed):
            column.append(values[a:b].tobytes())
        columns[4].append(hashes[moved[covered[a] : covered[b]]].tobytes())
    yield pa.RecordBatch.from_arrays(
        [pa.array(route[begins], pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], _PACKED
    )


def _after_first(hashes: np.ndarray, labels: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place (smaller id, then smaller start)."""
    order = np.lexsort((starts, ids, labels, hashes))
    h, label, owner, start = hashes[order], labels[order], ids[order], starts[order]
    new = np.ones(len(order), bool)
    new[1:] = (h[1:] != h[:-1]) | (label[1:] != label[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = (owner != owner[first]) | (start != start[first])
    return out


def _later_windows(packed: pa.Table) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occurred before, from all packed runs of one bucket."""

    def column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

    settled = np.array([len(x.as_py()) == 0 for x in packed.column("hashes")], bool)
    for rows, known in ((packed.filter(pa.array(settled)), True), (packed.filter(pa.array(~settled)), False)):
        ids, starts, lengths = column(rows, "ids", np.int64), column(rows, "starts", np.int32), column(rows, "lengths", np.int32)
        if not len(ids):
            continue
        if not known:
            run = np.repeat(np.arange(len(ids)), lengths)
            windows = expanded(starts.astype(np.int64), lengths.astype(np.int64))
            later = np.flatnonzero(
                _after_first(column(rows, "hashes", np.uint64), column(rows, "labels", np.uint64)[run], ids[run], windows)
            )
            at, lengths = stretches(windows[later], run[later])
            ids, starts = ids[run[later[at]]], windows[later[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts.astype(np.int32)), pa.array(lengths.astype(np.int32))], _PLACES
        )

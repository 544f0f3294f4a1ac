"""Removing every byte string of a given length that occurs twice, by refining suffix buckets.

Suffixes only matter as far as the window reaches, and only where their
window may occur elsewhere.  A merged sketch of the windows' labels finds those
places; runs of neighbouring windows then travel with their bytes to the task of
their label.  There the suffixes are bucketed by their first eight bytes, and
the buckets are refined by bucket-pointer refinement: sorting on a suffix's own
bucket and the bucket of the suffix a known distance further on doubles the
length on which a bucket's members agree.  Each round reuses the buckets of the
one before, suffixes alone in a bucket drop out, and five rounds reach 200
bytes.  All of this compares the bytes themselves.

Windows under a label counted too often for one task travel alone, as hashes,
to the task of their own content, each once per batch however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tessera.llm.batches import small_batches, text_slices
from tessera.llm.columns import whole_text
from tessera.llm.sketches import Thresholds, count_items, sketch_bits, table_bytes
from tessera.llm.windows import BYTE_VALUES, Rolling, expanded, label_runs, mixed, stretches

# Labels counted at least this often send their windows one by one.
CROWDED = 256
_SKETCH_ROWS = 2
_SLICE_BYTES = 1_000_000
# So many slices send what they found together.
_SLICES_TOGETHER = 12
# Suffixes are compared in buckets that each hold the windows of about this much of the table.
_BUCKET_BYTES = 1_000_000
_FIRST_BYTES = 8
_PACKED = ["bucket", "ids", "starts", "lengths", "content"]
_PACKED_SCHEMA = "bucket int, ids binary, starts binary, lengths binary, content binary"
# In place of the number of windows: one window sent as its hash, or already known to occur twice.
_HASHED, _REPEATED = -1, -2


def repeated_suffixes(text: np.ndarray, room: np.ndarray, depth: int) -> np.ndarray:
    """Positions whose next ``depth`` bytes also start at another position.

    ``room`` tells how many bytes each position has until its own piece ends;
    ``depth`` is at least 8.
    """
    length = _FIRST_BYTES
    at = np.flatnonzero(room >= depth)
    starting = np.flatnonzero(room >= length)
    key = np.zeros(len(starting), np.uint64)
    for n in range(length):
        key = (key << np.uint64(8)) | text[starting + n]
    at, bucket = _shared_buckets(starting, key, len(text))
    while length < depth:
        longer = min(2 * length, depth)
        later = longer - length
        at = at[room[at] >= longer]
        at = at[bucket[at + later] > 0]
        key = (bucket[at].astype(np.uint64) << np.uint64(32)) | bucket[at + later]
        at, bucket = _shared_buckets(at, key, len(text))
        length = longer
    return at


def _shared_buckets(at: np.ndarray, key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the keys that several positions have; 0 marks positions that are alone."""
    order = np.argsort(key)
    ranked = key[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    number = np.cumsum(new)
    alone = new & np.append(new[1:], True)
    bucket = np.zeros(size, np.uint32)
    shared = order[~alone]
    bucket[at[shared]] = number[~alone]
    return np.sort(at[shared]), bucket


def drop_repeated_substrings(
    df: DataFrame, id: str = "doc_id", text: str = "text", window: int = 200, gram: int = 64, crowded: int = CROWDED
) -> DataFrame:
    """The input with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Texts count as UTF-8 bytes, NULL as none.  A byte goes when a string of
    ``window`` bytes covering it also starts anywhere else, in the same or in
    another row; ``n_spans`` counts the stretches cut out.  What stays is
    binary, as a cut can fall inside a character.  ``id`` holds whole numbers;
    rows repeated under one id are repeats of each other.  Columns named like
    the four new ones are replaced.
    """
    docs = df.select(F.col(id).cast("bigint").alias("id"), whole_text(F.col(text)).alias("text"))
    buckets = min(1 << 30, 1 + table_bytes(docs) // _BUCKET_BYTES)

    def joined(batch: pa.RecordBatch, part: slice) -> tuple[np.ndarray, np.ndarray]:
        texts = [t.encode() for t in batch.column("text")[part.start : part.stop].to_pylist()]
        return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)

    def labels(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for part in text_slices(batch.column("text"), _SLICE_BYTES):
            content, lengths = joined(batch, part)
            found.append(label_runs(Rolling(BYTE_VALUES[content]), lengths, window, gram).labels)
        return np.concatenate(found)

    counted = df.sparkSession.sparkContext.broadcast(
        count_items(docs.select("text"), labels, _SKETCH_ROWS, sketch_bits(docs, 8), (2, crowded))
    )

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").fill_null(-1).to_numpy(zero_copy_only=False)
            parts = text_slices(batch.column("text"), _SLICE_BYTES)
            while group := list(islice(parts, _SLICES_TOGETHER)):
                yield from _packed([_suspect_runs(*joined(batch, p), ids[p], counted.value, window, gram) for p in group], buckets)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch))
        for _, bucket in groupby(rows, key=lambda row: row["bucket"]):
            found = _repeated_runs(list(bucket), window)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "start", "length"])

    places = (
        docs.mapInArrow(suspects, _PACKED_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(repeated, "id bigint, start bigint, length bigint")
    )
    removed = places.groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("__runs"))

    new = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    columns = [c for c in df.columns if c not in new]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, gone, spans, kept = [], [], [], []
            for t, runs in zip(batch.column("__text").to_pylist(), batch.column("__runs").to_pylist()):
                content = t.encode()
                sizes.append(len(content))
                edges = _cut_out(runs or [], window)
                spans.append(len(edges))
                gone.append(sum(b - a for a, b in edges))
                ends = [0, *[b for _, b in edges]]
                kept.append(b"".join(content[a:b] for a, b in zip(ends, [*[a for a, _ in edges], len(content)])))
            names = [n for n in batch.schema.names if n not in ("__text", "__runs")]
            counts = [pa.array(x, pa.int64()) for x in (sizes, gone, spans)]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *counts, pa.array(kept, pa.binary())], [*names, *new])

    schema = StructType(
        [df.schema[c] for c in columns] + [StructField(n, LongType()) for n in new[:3]] + [StructField("kept_bytes", BinaryType())]
    )
    whole = df.select(*columns, whole_text(F.col(text)).alias("__text"), F.col(id).cast("bigint").alias("__id"))
    return whole.join(removed.withColumnRenamed("id", "__id"), "__id", "left").drop("__id").mapInArrow(rewrite, schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for n in range(batch.num_rows):
        yield batch.slice(n, 1).to_pylist()[0]


def _cut_out(runs: list[dict], window: int) -> list[tuple[int, int]]:
    """The stretches that runs of repeated windows cover, joined where they touch."""
    edges: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["length"] - 1 + window) for r in runs):
        if edges and start <= edges[-1][1]:
            edges[-1] = edges[-1][0], max(edges[-1][1], end)
        else:
            edges.append((start, end))
    return edges


def _suspect_runs(content: np.ndarray, sizes: np.ndarray, ids: np.ndarray, counted: Thresholds, window: int, gram: int):
    """``(route, id, start, length, bytes)`` arrays of the windows that may occur again."""
    rolling = Rolling(BYTE_VALUES[content])
    runs = label_runs(rolling, sizes, window, gram)
    runs = type(runs)(*[x[counted.reached(runs.labels)] for x in runs])
    text_starts = np.cumsum(sizes) - sizes
    owner = np.searchsorted(text_starts, runs.starts, "right") - 1
    crowded = counted.reached(runs.labels, 1)
    few = ~crowded
    reach = runs.lengths[few] + window - 1
    together = (
        mixed(runs.labels[few]), ids[owner[few]], runs.starts[few] - text_starts[owner[few]], runs.lengths[few],
        reach, content[expanded(runs.starts[few], reach)],
    )
    windows = expanded(runs.starts[crowded], runs.lengths[crowded])
    of_window = np.repeat(owner[crowded], runs.lengths[crowded])
    alone = rolling.spans(windows, windows + window), ids[of_window], windows - text_starts[of_window]
    return together, alone


def _packed(found: list, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each task that a batch has windows for."""
    route, ids, starts, lengths, reach, content = (np.concatenate([t[k] for t, _ in found]) for k in range(6))
    hashes, own_ids, own_starts = (np.concatenate([a[k] for _, a in found]) for k in range(3))
    # Equal windows of a batch send one of them; all of them are known to occur twice.
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    twice = ~(new & np.append(new[1:], True))
    sent, known = order[new], order[twice]
    known = known[np.lexsort((own_starts[known], own_ids[known]))]
    begins, run_lengths = stretches(own_starts[known], own_ids[known])
    known = known[begins]
    sizes = np.concatenate([reach, np.full(len(sent), 8), np.full(len(known), 8)])
    content = np.concatenate([content, hashes[sent].view(np.uint8), run_lengths.astype(np.int64).view(np.uint8)])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    route = np.concatenate([route, mixed(hashes[sent]), own_ids[known].astype(np.uint64)]) % np.uint64(buckets)
    ids = np.concatenate([ids, own_ids[sent], own_ids[known]]).astype(np.int64)
    starts = np.concatenate([starts, own_starts[sent], own_starts[known]]).astype(np.int64)
    lengths = np.concatenate([lengths, np.full(len(sent), _HASHED), np.full(len(known), _REPEATED)]).astype(np.int32)
    order = np.argsort(route, kind="stable")
    begins = np.flatnonzero(np.diff(route[order].astype(np.int64), prepend=-1))
    columns: list[list[bytes]] = [[], [], [], []]
    for rows in np.split(order, begins[1:]) if len(order) else []:
        for column, values in zip(columns, (ids, starts, lengths)):
            column.append(values[rows].tobytes())
        columns[3].append(content[expanded(offsets[rows], sizes[rows])].tobytes())
    yield pa.RecordBatch.from_arrays(
        [pa.array(route[order[begins]].astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]], _PACKED
    )


def _repeated_runs(rows: list[dict], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, start, length)`` of runs of windows that occur more than once among one task's rows."""
    ids = np.frombuffer(b"".join(r["ids"] for r in rows), np.int64)
    starts = np.frombuffer(b"".join(r["starts"] for r in rows), np.int64)
    kinds = np.frombuffer(b"".join(r["lengths"] for r in rows), np.int32).astype(np.int64)
    content = b"".join(r["content"] for r in rows)
    sizes = np.where(kinds > 0, kinds + window - 1, 8)
    offsets = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(content, np.uint8)

    def numbers(which: np.ndarray, kind: type) -> np.ndarray:
        return symbols[expanded(offsets[which], sizes[which])].view(kind)

    known = np.flatnonzero(kinds == _REPEATED)
    out = [(ids[known], starts[known], numbers(known, np.int64))]

    hashed = np.flatnonzero(kinds == _HASHED)
    _, same, times = np.unique(numbers(hashed, np.uint64), return_inverse=True, return_counts=True)
    twice = hashed[times[same] > 1]
    out.append((ids[twice], starts[twice], np.ones(len(twice), np.int64)))

    # Runs with equal bytes repeat as a whole; one of them stands for all in the comparison with others.
    runs = np.flatnonzero(kinds > 0)
    first: dict[bytes, int] = {}
    stands = np.array(
        [first.setdefault(content[a : a + n], i) for i, a, n in zip(runs.tolist(), offsets[runs].tolist(), sizes[runs].tolist())],
        np.int64,
    )
    copies = np.bincount(stands, minlength=len(kinds))[stands] > 1 if len(runs) else np.zeros(0, bool)
    out.append((ids[runs[copies]], starts[runs[copies]], kinds[runs[copies]]))

    distinct = np.array(sorted(first.values()), np.int64)
    pieces = sizes[distinct]
    text = symbols[expanded(offsets[distinct], pieces)]
    ends = np.cumsum(pieces)
    found = repeated_suffixes(text, np.repeat(ends, pieces) - np.arange(len(text)), window)
    piece = np.searchsorted(ends, found, "right")
    begins, lengths = stretches(found, piece)
    piece, found = distinct[piece[begins]], found[begins] - (ends - pieces)[piece[begins]]
    out.append((ids[piece], starts[piece] + found, lengths))
    return tuple(np.concatenate([o[k] for o in out]).astype(np.int64) for k in range(3))

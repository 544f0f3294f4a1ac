"""Packing documents into training sequences of one length.

A document's whole windows become sequences of their own.  What is left of all
documents is described by a histogram of lengths, and packed from it:

1. All combinations of up to three lengths that fill a window exactly are
   enumerated.
2. Non-negative least squares finds how often to use each, so that together
   they use up the histogram.
3. The counts are rounded.  What remains goes to windows of half the length, which
   suit shorter documents, and so on; these windows are put side by side.
4. The few residual documents are laid end to end and cut where a sequence is
   full.  Only these are ever cut to fit.

The histogram has one entry per length, however large the table is.  Rows
find their place from their rank among the documents of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tessera.llm.batches import text_slices
from tessera.operators.relational import quote
from tessera.workspace import materialize

# Windows shorter than this are left to the residual documents.
SHORTEST_WINDOW = 64
_STEPS = 200
_SLICE_BYTES = 4_000_000
NEW = ["ids", "start", "length", "total", "sequence_id", "offset"]


def combinations(present: np.ndarray, window: int) -> np.ndarray:
    """All descending triples of lengths that add up to ``window``; unused places hold 0.

    ``present`` tells for each length whether any document has it.
    """
    usable = present[: window + 1].copy()
    usable[0] = True
    lengths, found = np.flatnonzero(usable), [np.zeros((0, 3), np.int64)]
    for a in lengths[lengths * 3 >= window]:
        b = lengths[(lengths <= a) & (lengths <= window - a)]
        c = window - a - b
        fits = (c <= b) & usable[c]
        found.append(np.stack([np.full(fits.sum(), a), b[fits], c[fits]], 1))
    return np.concatenate(found)


def repeat_counts(triples: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: least squares over the histogram, never negative.

    Projected gradient steps with momentum; each length's error is weighed by
    how many combinations hold it, which bounds the step.
    """
    size = len(histogram)

    def used(counts: np.ndarray) -> np.ndarray:
        return sum(np.bincount(part, counts, size) for part in triples.T)

    holding = used(np.ones(len(triples)))
    weight = np.where(holding > 0, 1 / np.maximum(holding, 1), 0)
    weight[0] = 0
    counts = ahead = np.zeros(len(triples))
    momentum = 1.0
    for _ in range(_STEPS):
        error = (histogram - used(ahead)) * weight
        stepped = np.maximum(0, ahead + error[triples].sum(1) / 3)
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = stepped + (momentum - 1) / grown * (stepped - counts)
        counts, momentum = stepped, grown
    return counts


def rounded_counts(counts: np.ndarray, triples: np.ndarray, histogram: np.ndarray, multiple: int) -> np.ndarray:
    """Whole counts that the histogram can serve, a multiple of ``multiple`` in all.

    Rounding their running sum passes fractions on to the next combination, which differs little.
    """
    whole = np.diff(np.floor(np.cumsum(counts) + 0.5).astype(np.int64), prepend=0)
    left = histogram.tolist()
    for i in np.flatnonzero(whole):
        parts = [p for p in triples[i].tolist() if p]
        whole[i] = n = min(int(whole[i]), *[left[p] // parts.count(p) for p in parts])
        for p in parts:
            left[p] -= n
    surplus = int(whole.sum()) % multiple
    for i in np.flatnonzero(whole)[::-1]:
        taken = min(surplus, int(whole[i]))
        whole[i] -= taken
        surplus -= taken
        if not surplus:
            break
    return whole


class Plan(NamedTuple):
    """Where ranks of the remainders, ordered by length, go.

    From rank ``begins[i]`` on, the n-th remainder fills place ``offsets[i]`` of
    the n-th window after ``firsts[i]``; windows are ``windows[i]`` long and
    start at token ``firsts[i]``.  Residual remainders have window 0 and are laid
    end to end from there.  ``ends`` are the sequence ends that don't follow from
    the window: those of the last, shorter sequences.
    """

    window: int
    begins: np.ndarray
    windows: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray
    tokens: int
    ends: list[int]

    def pieces(self, ranks: np.ndarray, lengths: np.ndarray) -> Iterator[list[tuple[int, int, int, int]]]:
        """Each remainder's pieces: first token and length inside it, sequence and place there."""
        at = np.searchsorted(self.begins, ranks, "right") - 1
        nth = ranks - self.begins[at]
        step = np.where(self.windows[at] > 0, self.windows[at], lengths)
        positions = self.firsts[at] + nth * step + self.offsets[at]
        for position, length in zip(positions.tolist(), lengths.tolist()):
            out, done = [], 0
            while done < length:
                sequence, begin, end = self.sequence(position + done)
                part = min(length - done, end - position - done)
                out.append((done, part, sequence, position + done - begin))
                done += part
            yield out

    def sequence(self, position: int) -> tuple[int, int, int]:
        """The sequence that holds a token position, its begin and its end."""
        whole = self.tokens // self.window
        if position < whole * self.window:
            n = position // self.window
            return n, n * self.window, (n + 1) * self.window
        n = int(np.searchsorted(self.ends, position, "right"))
        return whole + n, self.ends[n - 1] if n else whole * self.window, self.ends[n]

    def sequences(self) -> int:
        return self.tokens // self.window + len(self.ends)


def plan_packing(histogram: np.ndarray, window: int) -> Plan:
    """Pack remainders; ``histogram[n]`` of them have ``n`` tokens, for ``n`` below ``window``, a power of two."""
    left = histogram.astype(np.int64)
    left[0] = 0
    first_rank = np.cumsum(histogram) - histogram
    used = np.zeros(len(left), np.int64)
    entries: list[tuple[int, int, int, int]] = []
    tokens, size = 0, window
    while size >= min(SHORTEST_WINDOW, window):
        triples = combinations(left > 0, size)
        if len(triples):
            counts = rounded_counts(repeat_counts(triples, left), triples, left, window // size)
            for i in np.flatnonzero(counts):
                offset, n = 0, int(counts[i])
                for part in triples[i].tolist():
                    if part:
                        entries.append((int(first_rank[part] + used[part]), size, tokens, offset))
                        used[part] += n
                        left[part] -= n
                        offset += part
                tokens += n * size
        size //= 2
    for length in np.flatnonzero(left):
        entries.append((int(first_rank[length] + used[length]), 0, tokens, 0))
        tokens += int(left[length] * length)
    # The last tokens fill sequences whose lengths are powers of two.
    ends, at = [], tokens - tokens % window
    for bit in reversed(range(window.bit_length())):
        if tokens % window >> bit & 1:
            at += 1 << bit
            ends.append(at)
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    return Plan(window, *columns, tokens, ends)


def pack(df: DataFrame, ids: str = "ids", window: int = 2048, id_type: str = "<u4") -> DataFrame:
    """The input's token ids as pieces of sequences of at most ``window`` ids, a power of two.

    ``ids`` holds packed numbers of the NumPy type ``id_type``.  New columns:
    ``ids`` (those of the piece, as little-endian unsigned 32-bit numbers), ``start`` and ``length`` (the piece inside its
    row), ``total`` (the row's ids), ``sequence_id`` and ``offset`` (its place there).
    Every id lies in exactly one piece, and every sequence is full, but for a
    few at the end whose lengths are smaller powers of two.  Rows without ids give no
    pieces.  Other input columns are kept, except those named like the new ones.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    columns = [c for c in df.columns if c not in NEW]
    # Saved with a number for each row, so that rows that are equal stay apart.
    saved = materialize(
        df.select(F.struct(F.lit(0).alias("__none"), *[F.col(quote(c)) for c in columns]).alias("row"), F.col(quote(ids)).alias("ids"))
        .select("row", "ids", F.expr(f"octet_length(ids) div {np.dtype(id_type).itemsize}").alias("total"), F.monotonically_increasing_id().alias("number")),
        "token_ids",
    ).where("total > 0")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's rank and whole windows before it, in its own part."""
        part, ranks, windows = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            whole = batch.column("whole").to_numpy()
            before = windows + np.cumsum(whole) - whole
            places = [np.full(len(whole), part, np.int32), np.arange(ranks, ranks + len(whole)), before]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places)], [*batch.schema.names, "part", "rank", "windows"])
            ranks, windows = ranks + len(whole), windows + int(whole.sum())

    lengths = saved.select("number", F.expr(f"total % {window}").alias("rest"), F.expr(f"total div {window}").alias("whole"))
    ranked = materialize(
        lengths.repartitionByRange("rest", "number")
        .sortWithinPartitions("rest", "number")
        .mapInArrow(number, "number bigint, rest bigint, whole bigint, part int, rank bigint, windows bigint"),
        "packing_ranks",
    )
    histogram = np.zeros(window, np.int64)
    for row in ranked.groupBy("rest").count().collect():  # at most one row per length
        histogram[row.rest] = row["count"]
    plan = df.sparkSession.sparkContext.broadcast(plan_packing(histogram, window))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("whole").alias("w"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"), F.coalesce(F.sum("w").over(before), F.lit(0)).alias("w"))
    placed = ranked.join(F.broadcast(starts), "part").select(  # one row per part
        "number", (F.col("rank") + F.col("n")).alias("rank"), (F.col("windows") + F.col("w")).alias("windows")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("ids"), _SLICE_BYTES):
                yield _cut(batch.slice(part.start, part.stop - part.start), plan.value, columns, id_type)

    numbers = [StructField(name, LongType()) for name in NEW[1:]]
    schema = StructType([*[df.schema[c] for c in columns], StructField("ids", BinaryType()), *numbers])
    return saved.join(placed, "number").select("row", "ids", "total", "rank", "windows").mapInArrow(cut, schema)


def _cut(rows: pa.RecordBatch, plan: Plan, columns: list[str], id_type: str) -> pa.RecordBatch:
    """The pieces of some rows."""
    window, first_whole = plan.window, plan.sequences()
    totals, ranks = rows.column("total").to_numpy(), rows.column("rank").to_numpy()
    rests = totals % window
    placed = iter(plan.pieces(ranks[rests > 0], rests[rests > 0]))
    owners: list[int] = []
    ids: list[bytes] = []
    pieces: list[tuple[int, ...]] = []
    for row, (packed, total, windows) in enumerate(zip(rows.column("ids").to_pylist(), totals.tolist(), rows.column("windows").to_pylist())):
        whole = total // window
        found = [(k * window, window, first_whole + windows + k, 0) for k in range(whole)]
        if total % window:
            found += [(whole * window + start, length, sequence, offset) for start, length, sequence, offset in next(placed)]
        packed = np.frombuffer(packed, id_type).astype("<u4").tobytes()
        for start, length, sequence, offset in found:
            owners.append(row)
            ids.append(packed[4 * start : 4 * (start + length)])
            pieces.append((start, length, total, sequence, offset))
    kept = rows.column("row").take(pa.array(owners, pa.int64()))
    numbers = np.array(pieces, np.int64).reshape(-1, 5).T
    return pa.RecordBatch.from_arrays(
        [*[kept.field(i + 1) for i in range(len(columns))], pa.array(ids, pa.binary()), *map(pa.array, numbers)], [*columns, *NEW]
    )

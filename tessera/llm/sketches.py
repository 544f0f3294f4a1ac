"""Counting sketches merged from all partitions of a table.

Every task hashes its items to cells and sends, for each slice of the
sketch, only the cells that it touched.  Slices are summed in parallel; what
returns to the driver is a few bits per cell: whether its count reaches
given thresholds.  A cell counts at least the items that fall on it, so no item
that reaches a threshold is ever missed, however full the sketch is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BITS = 20
# The largest sketch: 2^28 cells a row, 32 MB for each row and threshold.
MOST_BITS = 28
_SCHEMA = "slice int, cells binary"
# Odd multipliers that give each row of the sketch its own cells.
_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def table_bytes(df: DataFrame) -> int:
    """Spark's estimate of a frame's size, from file sizes; no job runs for it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def sketch_bits(df: DataFrame, bytes_per_cell: int) -> int:
    """The number of cells, as a power of two, for a table of this size on disk.

    It grows with the table up to :data:`MOST_BITS`; beyond that the sketch
    lets more items through, which costs time but changes no result.
    """
    return int(np.clip(int(table_bytes(df) // bytes_per_cell).bit_length(), SLICE_BITS, MOST_BITS))


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each 64-bit hash in one row of a sketch of ``2**bits`` cells."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_ROWS[row])
    return mixed >> np.uint64(64 - bits)


def touched_cells(hashes: np.ndarray, rows: int, bits: int) -> pa.RecordBatch:
    """The cells that items fall on (one item per entry), as one binary for each slice touched."""
    slices: list[int] = []
    packed: list[bytes] = []
    for row in range(rows):
        found = np.sort(cells(hashes, row, bits) + np.uint64(row << bits))
        of_slice = (found >> np.uint64(SLICE_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.diff(of_slice, prepend=-1))
        for part in np.split(found, starts[1:]) if len(found) else []:
            slices.append(int(part[0]) >> SLICE_BITS)
            packed.append((part & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32).tobytes())
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(packed, pa.binary())], ["slice", "cells"])


class Thresholds:
    """For each threshold, one bit per cell: does its count reach it?"""

    def __init__(self, rows: int, bits: int, marks: list[np.ndarray]):
        self.rows, self.bits, self.marks = rows, bits, marks

    def reached(self, hashes: np.ndarray, threshold: int = 0) -> np.ndarray:
        """Which items may reach the threshold: all of their cells do."""
        marks, out = self.marks[threshold], np.ones(len(hashes), bool)
        for row in range(self.rows):
            cell = cells(hashes, row, self.bits) + np.uint64(row << self.bits)
            out &= (marks[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def count_items(
    df: DataFrame,
    items: Callable[[pa.RecordBatch], np.ndarray],
    rows: int,
    bits: int,
    thresholds: Sequence[int] = (2,),
) -> Thresholds:
    """Count the 64-bit hashes that ``items`` finds in each batch of ``df``."""

    def touch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield touched_cells(items(batch), rows, bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = -1, np.zeros(0, np.int64)

        def finished() -> pa.RecordBatch:
            marks = b"".join(np.packbits(counts >= t, bitorder="little").tobytes() for t in thresholds)
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([marks], pa.binary())], ["slice", "cells"])

        for batch in batches:
            for number, packed in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                if number != current:
                    if current >= 0:
                        yield finished()
                    current, counts = number, np.zeros(1 << SLICE_BITS, np.int64)
                found, times = np.unique(np.frombuffer(packed.as_buffer(), np.uint32), return_counts=True)
                counts[found] += times
        if current >= 0:
            yield finished()

    merged = df.mapInArrow(touch, _SCHEMA).repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, _SCHEMA)
    width = 1 << (SLICE_BITS - 3)
    marks = [np.zeros(rows << (bits - 3), np.uint8) for _ in thresholds]
    # The slices are the bounded sketch itself: a few bits per cell, whatever the table holds.
    for row in merged.collect():
        found = np.frombuffer(row.cells, np.uint8).reshape(len(thresholds), width)
        for mark, part in zip(marks, found):
            mark[row.slice * width : (row.slice + 1) * width] = part
    return Thresholds(rows, bits, marks)


def seen_twice(df: DataFrame, items: Callable[[pa.RecordBatch], np.ndarray], hashes: int, bits: int) -> Thresholds:
    """Two Bloom filters over the 64-bit hashes that ``items`` finds; returns the one of items seen twice.

    A bit that a new item finds set in the first filter is set in the second,
    too.  Filters of several tasks are merged by the same rule, so an item
    that occurs twice anywhere has all its bits in the second filter.
    """

    def bit_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each slice of the filters, the bits that a batch sets once and those that it sets again."""
        for batch in batches:
            found = items(batch)
            slices, once, again = [], [], []
            for row in range(hashes):
                numbers, times = np.unique(cells(found, row, bits) + np.uint64(row << bits), return_counts=True)
                of_slice = (numbers >> np.uint64(SLICE_BITS)).astype(np.int64)
                inside = (numbers & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32)
                edges = np.append(np.flatnonzero(np.diff(of_slice, prepend=-1)), len(numbers))
                for a, b in zip(edges[:-1], edges[1:]):
                    slices.append(int(of_slice[a]))
                    once.append(inside[a:b].tobytes())
                    again.append(inside[a:b][times[a:b] > 1].tobytes())
            columns = [pa.array(slices, pa.int32()), pa.array(once, pa.binary()), pa.array(again, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(n) for n in ("slice", "once", "again"))))
        for number, parts in groupby(rows, key=lambda row: row[0].as_py()):
            once, twice = np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
            for _, new, again in parts:
                new = np.frombuffer(new.as_buffer(), np.uint32)
                twice[new] |= once[new]
                twice[np.frombuffer(again.as_buffer(), np.uint32)] = True
                once[new] = True
            packed = np.packbits(twice, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([packed], pa.binary())], ["slice", "cells"])

    sent = df.mapInArrow(bit_numbers, "slice int, once binary, again binary")
    filters = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, _SCHEMA)
    width, marks = 1 << (SLICE_BITS - 3), np.zeros(hashes << (bits - 3), np.uint8)
    # One bit per cell of the bounded filter returns, whatever the table holds.
    for row in filters.collect():
        marks[row.slice * width : (row.slice + 1) * width] = np.frombuffer(row.cells, np.uint8)
    return Thresholds(hashes, bits, [marks])

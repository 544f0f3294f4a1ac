"""Cutting Arrow batches into pieces that bound a Python worker's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ROWS = 1000


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(texts: pa.Array, most: int) -> Iterator[slice]:
    """Slices of about ``most`` bytes; a longer text is a slice of its own."""
    start = size = 0
    for n, length in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + length > most:
            yield slice(start, n)
            start, size = n, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


@contextmanager
def limited_batches(spark: SparkSession, most: int = 4 << 20) -> Iterator[None]:
    """Within this context Spark hands Python workers about ``most`` bytes at once, not 10,000 texts of any length.

    A worker holds several copies of what it is given, and workers are used
    again by later steps.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, usual)

"""Removing lines that many documents share.

Two Bloom filters hold the hashes of lines seen in one document and of those
seen in two: a bit that is already set in the first is set in the second, in
each task and when the tasks' filters are merged.  Only lines found in the
second filter are shuffled.  They are then counted exactly, so the filters'
false alarms cost a little traffic and never a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tessera.llm.batches import small_batches
from tessera.llm.columns import whole_text
from tessera.llm.sketches import seen_twice, sketch_bits
from tessera.workspace import materialize

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_HASH_FUNCTIONS = 2
# Up to so many shared lines are sent to every task.
SENT_TO_ALL = 500_000
# Beyond that, documents with the same line meet in this many tasks.
SALTS = 16


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit digest of a line without outer ASCII white space and with A-Z in lower case; None if it is short."""
    key = line.strip()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return blake2b(key.translate(_LOWER), digest_size=16).digest()


def _document_keys(text: str, min_chars: int) -> set[bytes]:
    return {k for line in text.encode().split(b"\n") if (k := line_key(line, min_chars))}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _with_last(found: DataFrame, shared: DataFrame, sent_to_all: int) -> DataFrame:
    """Each document's shared lines with the last document that has them; no line brings all its documents to one task."""
    if shared.count() <= sent_to_all:
        return found.join(F.broadcast(shared), "key")
    salted = found.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["key", "salt"])


def drop_shared_lines(
    df: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, sent_to_all: int = SENT_TO_ALL
) -> DataFrame:
    """The input with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines of at least ``min_chars`` characters that occur in at least
    ``min_docs`` documents stay only in the document with the largest id,
    there as often as it has them.  NULL and empty texts are one empty line.
    Rows repeated under one id count as one document; rows without an id
    count as none and keep their lines.  Columns named like the
    three new ones are replaced.
    """
    docs = df.select(F.col(id).alias("id"), whole_text(F.col(text)).alias("text"))
    once_a_document = lambda batch: _hashes([k for t in batch.column("text").to_pylist() for k in _document_keys(t, min_chars)])
    repeated = df.sparkSession.sparkContext.broadcast(
        seen_twice(docs.select("text"), once_a_document, _HASH_FUNCTIONS, sketch_bits(docs, 16))
    )

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for n, t in enumerate(batch.column("text").to_pylist()):
                found = _document_keys(t, min_chars)
                keys += found
                owners += [n] * len(found)
            kept = np.flatnonzero(repeated.value.reached(_hashes(keys)))
            ids = batch.column("id").take(pa.array(np.array(owners, np.int64)[kept]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([keys[i] for i in kept], pa.binary())], ["id", "key"])

    id_field = StructField("id", df.schema[id].dataType)
    found = materialize(
        docs.mapInArrow(suspects, StructType([id_field, StructField("key", BinaryType())])).distinct(), "repeated_lines"
    )
    shared = materialize(
        found.groupBy("key").agg(F.count("id").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= min_docs).drop("docs"),
        "shared_lines",
    )
    dropped = _with_last(found, shared, sent_to_all).where(F.col("id") != F.col("last")).groupBy("id").agg(F.collect_list("key").alias("__drop"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines_in, lines_out, texts = [], [], []
            for t, drop in zip(batch.column("__text").to_pylist(), batch.column("__drop").to_pylist()):
                lines = t.split("\n")
                if drop:
                    gone = set(drop)
                    kept = [line for line in lines if line_key(line.encode(), min_chars) not in gone]
                    t = "\n".join(kept)
                else:
                    kept = lines
                lines_in.append(len(lines))
                lines_out.append(len(lines) - len(kept))
                texts.append(t)
            names = [n for n in batch.schema.names if n not in ("__text", "__drop")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(lines_in, pa.int64()), pa.array(lines_out, pa.int64()), pa.array(texts, pa.string())],
                [*names, *new],
            )

    new = ["n_lines", "n_dropped", "kept_text"]
    columns = [c for c in df.columns if c not in new]
    schema = StructType(
        [df.schema[c] for c in columns]
        + [StructField("n_lines", LongType()), StructField("n_dropped", LongType()), StructField("kept_text", StringType())]
    )
    joined = df.select(*columns, whole_text(F.col(text)).alias("__text"), F.col(id).alias("__id")).join(
        dropped.withColumnRenamed("id", "__id"), "__id", "left"
    )
    return joined.drop("__id").mapInArrow(rewrite, schema)

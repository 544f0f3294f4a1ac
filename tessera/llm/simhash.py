"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, cut here into a ring of eight segments.  When two
fingerprints differ in at most ``d`` bits, some segment starts a chain along
the ring whose first ``l`` segments together differ in at most ``l * d / 8``
bits, for every ``l``.  The chain's first segments must therefore be equal,
and among the next ones, as long as the budget stays at one bit, all but one
must be.  Those equal segments are the join keys (32 bits for a distance of
3); the pairs found then have to keep the budget along the whole chain, whose
last step is the full distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.columns import whole_text
from tessera.operators.components import connected_components
from tessera.workspace import materialize

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEED = 42


def text_fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "little")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number; NULL counts as empty."""

    @pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(whole_text(text))


def _budgets(distance: int) -> list[int]:
    """How many bits the first 1, 2, ... segments of a chain may differ in."""
    return [n * distance // SEGMENTS for n in range(1, SEGMENTS + 1)]


def _key_masks(distance: int) -> list[tuple[int, int]]:
    """``(start, mask)``: the segments that must be equal, for every start and every segment left out."""
    equal = _budgets(distance).count(0)
    within_one = equal + _budgets(distance).count(1)
    masks = []
    for start in range(SEGMENTS):
        for omitted in range(equal, max(within_one, equal + 1)):
            ring = [(start + n) % SEGMENTS for n in range(max(within_one, equal)) if n != omitted]
            masks.append((start, sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * s) for s in ring)))
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_pairs(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in 1 to ``distance`` bits.

    ``fingerprints`` holds ``(id, fingerprint)``, each fingerprint once; a pair
    may come up several times.  ``distance`` is below the number of segments.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")
    keys = F.array(
        *[
            F.struct(
                F.lit(n).alias("rule"),
                F.lit(start * SEGMENT_BITS).alias("turn"),
                F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"),
            )
            for n, (start, mask) in enumerate(_key_masks(distance))
        ]
    )
    keyed = fingerprints.select("id", "fingerprint", F.inline(keys))
    # Each row became many, which Spark's size estimates miss: without the hint it would gather one side in its driver.
    left, right = keyed.alias("l"), keyed.hint("merge").alias("r")
    differ = "(l.fingerprint ^ r.fingerprint)"
    # The differing bits, turned so that the chain starts at the lowest one.
    chain = f"(shiftrightunsigned({differ}, l.turn) | shiftleft({differ}, 64 - l.turn))"
    within = " AND ".join(
        f"bit_count({chain} & {_signed((1 << (SEGMENT_BITS * (n + 1))) - 1)}L) <= {budget}"
        for n, budget in enumerate(_budgets(distance))
    )
    return left.join(
        right,
        F.expr(f"l.rule = r.rule AND l.key = r.key AND l.fingerprint < r.fingerprint AND {within}"),
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def _marked(df: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    return materialize(df.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "simhash")


def _linked_fingerprints(marked: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, first)`` for each distinct fingerprint of ``(id, fingerprint)`` rows.

    ``first`` holds the ``id`` and ``fingerprint`` that come first among all
    that the fingerprint reaches; a missing id comes after all others.
    """
    # Equal fingerprints meet once, however many rows share them.  The fingerprint is part
    # of the node, so neither missing nor repeated ids join what the texts keep apart.
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    nodes = distinct.select(
        "fingerprint", F.struct(F.col("id").isNull().alias("nameless"), F.col("id"), F.col("fingerprint")).alias("id")
    )
    links = connected_components(near_pairs(nodes, distance), "a", "b")
    # Saved, so that later joins have plain shuffles on both sides, whose hot fingerprints Spark can split.
    return materialize(
        nodes.join(links.hint("merge"), F.col("id") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("component", "id").alias("first")
        ),
        "simhash_groups",
    )


def near_duplicate_groups(
    df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row.

    Rows link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that a row reaches over such links, its
    own included, and NULL if it reaches none.  Texts without words all have
    fingerprint 0.  Only ``id`` and ``text`` are read; repeated rows each keep
    their row.
    """
    marked = _marked(df, id, text, shingle)
    groups = _linked_fingerprints(marked, distance).select("fingerprint", F.col("first.id").alias("component_id"))
    return marked.join(groups.hint("merge"), "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """The input's columns, one row for each group of near duplicates: the one with the smallest id.

    A row without an id stays only where its whole group has none.
    """
    groups = _linked_fingerprints(_marked(df, id, text, shingle), distance)
    first = groups.select(F.col("first.id").alias("__keep"), F.col("first.fingerprint").alias("__kept")).distinct()
    keyed = df.withColumn("__fingerprint", fingerprint(F.col(text), shingle)).withColumn("__id", F.col(id))
    stays = F.col("__id").eqNullSafe(F.col("__keep")) & (F.col("__fingerprint") == F.col("__kept"))
    return keyed.join(first, stays, "left_semi").dropDuplicates(["__fingerprint"]).select(*df.columns)

"""Row and key reconciliation between two versions of a table.

The central building block is :func:`side_counts`: both sides are tagged,
unioned and grouped on the compared columns, counting copies per side.  One
shuffle, with map-side partial aggregation that collapses repeated rows before
they leave their task, replaces the pair of full outer (or anti) joins a
hand-written diff needs.  Every multiset question below (diff, full match,
unmatched rows, drift) is a projection of those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import expand_copies, quote

LEFT_COUNT = "__n_left"
RIGHT_COUNT = "__n_right"
HAS_NULL = "__has_null"


def _cols(columns: Sequence[str]) -> list[Column]:
    return [F.col(quote(c)) for c in columns]


def _resolve_columns(left: DataFrame, right: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is None:
        columns = [c for c in left.columns]
    missing = [c for c in columns if c not in left.columns or c not in right.columns]
    if missing:
        raise ValueError(f"columns missing on a side: {missing}")
    return list(columns)


def _counts(
    left: DataFrame,
    right: DataFrame | None,
    columns: Sequence[str] | None,
    sides: tuple[str, str],
    side_column: str | None,
) -> tuple[DataFrame, list[str]]:
    """Per-side counts from two tables, or from one table whose ``side_column`` holds ``sides``."""
    if side_column is None:
        if right is None:
            raise ValueError("give a right table, or a side column of the left table")
        columns = _resolve_columns(left, right, columns)
        return side_counts(left, right, columns), columns
    if right is not None:
        raise ValueError("with a side column both sides come from the left table")
    columns = list(columns) if columns is not None else [c for c in left.columns if c != side_column]
    missing = [c for c in [*columns, side_column] if c not in left.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return tagged_counts(left, side_column, sides, columns), columns


def side_counts(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct row of ``columns`` with its copy count per side.

    Grouping treats NULL as equal to NULL; ``__has_null`` flags groups that a
    plain-equality comparison could never match.
    """
    tagged_left = left.select(*_cols(columns), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
    tagged_right = right.select(*_cols(columns), F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    has_null = reduce(lambda a, b: a | b, [F.col(quote(c)).isNull() for c in columns])
    return (
        tagged_left.unionByName(tagged_right)
        .groupBy(*_cols(columns))
        .agg(F.sum("__l").alias(LEFT_COUNT), F.sum("__r").alias(RIGHT_COUNT))
        .withColumn(HAS_NULL, has_null)
    )


def tagged_counts(
    df: DataFrame, side_column: str, sides: tuple[str, str], columns: Sequence[str]
) -> DataFrame:
    """Like :func:`side_counts` for one table holding both sides, told apart by ``side_column``.

    One scan and one aggregation: rows of other sides are filtered out at the
    scan, and the two sides are counted by the same grouping.
    """
    side = F.col(quote(side_column))
    has_null = reduce(lambda a, b: a | b, [F.col(quote(c)).isNull() for c in columns])
    return (
        df.where(side.isin(*sides))
        .groupBy(*_cols(columns))
        .agg(
            F.count_if(side == sides[0]).alias(LEFT_COUNT),
            F.count_if(side == sides[1]).alias(RIGHT_COUNT),
        )
        .withColumn(HAS_NULL, has_null)
    )


def unmatched_counts(counts: DataFrame, null_safe: bool) -> tuple[Column, Column]:
    """Copies of each side that have no equal row on the other side."""
    nl, nr = F.col(LEFT_COUNT), F.col(RIGHT_COUNT)
    never_matches = F.lit(False) if null_safe else F.col(HAS_NULL)
    left_out = F.when((nr == 0) | never_matches, nl).otherwise(F.lit(0))
    right_out = F.when((nl == 0) | never_matches, nr).otherwise(F.lit(0))
    return left_out, right_out


def table_diff(
    left: DataFrame,
    right: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    labels: tuple[str, str] = ("QA", "UAT"),
    null_safe: bool = False,
    source_column: str = "Source",
    side_column: str | None = None,
) -> DataFrame:
    """Symmetric difference of two tables, each row tagged with its side.

    A row is matched when the other side holds a row equal in every compared
    column.  With plain equality (the default) a NULL never equals anything,
    so rows holding a NULL are always reported; ``null_safe=True`` treats NULL
    as equal to NULL.  Matched rows give nothing however often they repeat;
    unmatched rows appear as often as on their side.

    The sides are ``left`` and ``right``; or, with ``side_column``, the rows
    of ``left`` whose side column equals ``labels[0]`` and ``labels[1]``,
    which reads that table once.
    """
    counts, columns = _counts(left, right, columns, labels, side_column)
    return diff_from_counts(counts, columns, labels, null_safe, source_column)


def diff_from_counts(
    counts: DataFrame,
    columns: Sequence[str],
    labels: tuple[str, str] = ("QA", "UAT"),
    null_safe: bool = False,
    source_column: str = "Source",
) -> DataFrame:
    """The tagged symmetric difference from per-side counts (see :func:`table_diff`)."""
    left_out, right_out = unmatched_counts(counts, null_safe)
    sides = F.array(
        F.struct(F.lit(labels[0]).alias("label"), left_out.cast("bigint").alias("n")),
        F.struct(F.lit(labels[1]).alias("label"), right_out.cast("bigint").alias("n")),
    )
    per_side = counts.select(*_cols(columns), F.explode(sides).alias("__side")).select(
        F.col("__side.label").alias(source_column), *_cols(columns), F.col("__side.n").alias("__copies")
    )
    return expand_copies(per_side, "__copies")


def unmatched_rows(
    left: DataFrame,
    right: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    null_safe: bool = False,
    sides: tuple[str, str] = ("left", "right"),
    side_column: str | None = None,
) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right`` (an anti join keeping repeats).

    With ``side_column`` both sides are rows of ``left`` told apart by ``sides``.
    """
    counts, columns = _counts(left, right, columns, sides, side_column)
    return unmatched_from_counts(counts, columns, null_safe)


def unmatched_from_counts(counts: DataFrame, columns: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left rows without a partner, from per-side counts (see :func:`unmatched_rows`)."""
    left_out, _ = unmatched_counts(counts, null_safe)
    return expand_copies(counts.select(*_cols(columns), left_out.cast("bigint").alias("__copies")), "__copies")


def full_outer_match(
    left: DataFrame,
    right: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    flags: tuple[str, str] = ("in_left", "in_right"),
    null_safe: bool = False,
    sides: tuple[str, str] = ("left", "right"),
    side_column: str | None = None,
) -> DataFrame:
    """Full outer equi-match on all compared columns, with a presence flag per side.

    Equal rows pair up as a join would, so ``a`` left copies and ``b`` right
    copies give ``a * b`` rows flagged on both sides.  The pairs are produced
    by expanding counts, never by joining a hot group with itself.  With
    ``side_column`` both sides are rows of ``left`` told apart by ``sides``.
    """
    counts, columns = _counts(left, right, columns, sides, side_column)
    return full_match_from_counts(counts, columns, flags, null_safe)


def full_match_from_counts(
    counts: DataFrame,
    columns: Sequence[str],
    flags: tuple[str, str] = ("in_left", "in_right"),
    null_safe: bool = False,
) -> DataFrame:
    """The full outer match from per-side counts (see :func:`full_outer_match`)."""
    nl, nr = F.col(LEFT_COUNT), F.col(RIGHT_COUNT)
    left_out, right_out = unmatched_counts(counts, null_safe)
    matched = F.when((left_out == 0) & (right_out == 0), nl * nr).otherwise(F.lit(0))
    parts = F.array(
        F.struct(F.lit(True).alias("l"), F.lit(True).alias("r"), matched.cast("bigint").alias("n")),
        F.struct(F.lit(True).alias("l"), F.lit(False).alias("r"), left_out.cast("bigint").alias("n")),
        F.struct(F.lit(False).alias("l"), F.lit(True).alias("r"), right_out.cast("bigint").alias("n")),
    )
    per_part = counts.select(*_cols(columns), F.explode(parts).alias("__p")).select(
        F.col("__p.l").alias(flags[0]),
        F.col("__p.r").alias(flags[1]),
        *_cols(columns),
        F.col("__p.n").alias("__copies"),
    )
    return expand_copies(per_part, "__copies")


def side_totals_by(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    group: str,
    null_safe: bool = False,
) -> DataFrame:
    """Per value of ``group``: rows per side and rows per side the diff reports."""
    return totals_from_counts(side_counts(left, right, columns), group, null_safe)


def totals_from_counts(counts: DataFrame, group: str, null_safe: bool = False) -> DataFrame:
    """Per ``group`` totals from per-side counts (see :func:`side_totals_by`)."""
    left_out, right_out = unmatched_counts(counts, null_safe)
    return counts.groupBy(F.col(quote(group))).agg(
        F.sum(LEFT_COUNT).cast("bigint").alias("left_rows"),
        F.sum(RIGHT_COUNT).cast("bigint").alias("right_rows"),
        F.sum(left_out).cast("bigint").alias("left_only_rows"),
        F.sum(right_out).cast("bigint").alias("right_only_rows"),
    )


def row_fingerprints(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row that also encode NULL positions.

    Spark's hash skips NULL inputs, so the null flags are hashed too; without
    them ``('a', NULL)`` and ``(NULL, 'a')`` would collide.
    """
    nulls = [F.col(quote(c)).isNull() for c in columns]
    values = [F.col(quote(c)) for c in columns]
    first = F.xxhash64(*nulls, *values)
    second = F.xxhash64(F.lit("second"), *reversed(values), *reversed(nulls))
    return first, second


def multiset_checksums(
    left: DataFrame, right: DataFrame, columns: Sequence[str], group: str
) -> DataFrame:
    """Per ``group`` value: row counts per side and whether the multisets agree.

    Each side is summarised by its row count and two order-independent sums of
    row hashes, computed in a single aggregation whose shuffle carries one
    small row per task and group.  Equal multisets always agree; different
    ones agree only on a 128-bit hash collision.
    """
    both = left.select(*_cols(columns), F.lit("l").alias("__side")).unionByName(
        right.select(*_cols(columns), F.lit("r").alias("__side"))
    )
    return tagged_checksums(both, "__side", ("l", "r"), columns, group)


def tagged_checksums(
    df: DataFrame, side_column: str, sides: tuple[str, str], columns: Sequence[str], group: str
) -> DataFrame:
    """:func:`multiset_checksums` for one table holding both sides, told apart by ``side_column``."""
    h1, h2 = row_fingerprints(columns)
    side = F.col(quote(side_column))
    both = df.where(side.isin(*sides)).select(
        F.col(quote(group)), side.alias("__side"), h1.alias("__h1"), h2.alias("__h2")
    )
    is_l, is_r = F.col("__side") == sides[0], F.col("__side") == sides[1]
    dec = "decimal(38,0)"
    agg = both.groupBy(F.col(quote(group))).agg(
        F.count(F.when(is_l, 1)).alias("left_rows"),
        F.count(F.when(is_r, 1)).alias("right_rows"),
        F.sum(F.when(is_l, F.col("__h1").cast(dec)).otherwise(0)).alias("__l1"),
        F.sum(F.when(is_r, F.col("__h1").cast(dec)).otherwise(0)).alias("__r1"),
        F.sum(F.when(is_l, F.col("__h2").cast(dec)).otherwise(0)).alias("__l2"),
        F.sum(F.when(is_r, F.col("__h2").cast(dec)).otherwise(0)).alias("__r2"),
    )
    same = (
        (F.col("left_rows") == F.col("right_rows"))
        & (F.col("__l1") == F.col("__r1"))
        & (F.col("__l2") == F.col("__r2"))
    )
    return agg.select(F.col(quote(group)), "left_rows", "right_rows", same.alias("same"))


def keyed_changes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    value_column: str,
    labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Per key: missing on a side, ambiguous, or changed, with both values.

    Each side's rows are first reduced to distinct rows per key (NULL equal
    to NULL).  A key with two or more distinct rows on a side is
    ``ambiguous``; with one row a side that differ in any compared column it
    is ``changed`` and lists those columns in the given order.
    Both steps aggregate with map-side combining, so a hot key never
    collects its rows in one task.
    """
    cols = list(keys) + list(compared)
    tagged = left.select(*_cols(cols), F.lit("l").alias("__side")).unionByName(
        right.select(*_cols(cols), F.lit("r").alias("__side"))
    )
    return tagged_keyed_changes(tagged, "__side", ("l", "r"), keys, compared, value_column, labels)


def tagged_keyed_changes(
    df: DataFrame,
    side_column: str,
    sides: tuple[str, str],
    keys: Sequence[str],
    compared: Sequence[str],
    value_column: str,
    labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """:func:`keyed_changes` for one table holding both sides, told apart by ``side_column``."""
    cols = list(keys) + list(compared)
    side = F.col(quote(side_column))
    distinct_rows = (
        df.where(side.isin(*sides)).select(*_cols(cols), side.alias("__side")).distinct()
    )
    row = F.struct(*_cols(compared))
    is_l, is_r = F.col("__side") == sides[0], F.col("__side") == sides[1]
    per_key = distinct_rows.groupBy(*_cols(keys)).agg(
        F.count(F.when(is_l, 1)).alias("__nl"),
        F.count(F.when(is_r, 1)).alias("__nr"),
        F.max(F.when(is_l, row)).alias("__lrow"),
        F.max(F.when(is_r, row)).alias("__rrow"),
    )
    nl, nr = F.col("__nl"), F.col("__nr")
    change = (
        F.when(nl == 0, F.lit(f"missing_in_{labels[0]}"))
        .when(nr == 0, F.lit(f"missing_in_{labels[1]}"))
        .when((nl > 1) | (nr > 1), F.lit("ambiguous"))
        .when(~F.col("__lrow").eqNullSafe(F.col("__rrow")), F.lit("changed"))
    )
    diff_names = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"__lrow.{quote(c)}").eqNullSafe(F.col(f"__rrow.{quote(c)}")), F.lit(c))
                for c in compared
            ]
        )
    )
    # A side's value is shown only when that side holds exactly one distinct
    # row for the key and the key is not ambiguous.
    clear = change != "ambiguous"
    return per_key.select(
        *_cols(keys),
        change.alias("change"),
        F.when((nl == 1) & clear, F.col(f"__lrow.{quote(value_column)}")).alias(f"{labels[0]}_value"),
        F.when((nr == 1) & clear, F.col(f"__rrow.{quote(value_column)}")).alias(f"{labels[1]}_value"),
        F.when(change == "changed", diff_names).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, copies: str = "copies") -> DataFrame:
    """Rows occurring more than once (NULL equal to NULL) with their copy count."""
    columns = list(columns or df.columns)
    return (
        df.groupBy(*_cols(columns))
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) > 1)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str, carried: Sequence[str], count_as: str
) -> DataFrame:
    """Per key, the row with the greatest non-NULL ``order_column`` and the row count.

    ``max`` over a struct led by the ordering column picks the latest row
    (NULL orders first, so it only wins when every value is NULL); it is an
    algebraic aggregate, so skewed keys combine map-side.
    """
    latest = F.max(F.struct(F.col(quote(order_column)).alias("__o"), *_cols(carried)))
    agg = df.groupBy(*_cols(keys)).agg(latest.alias("__latest"), F.count(F.lit(1)).alias(count_as))
    return agg.select(
        *_cols(keys),
        *[F.col(f"__latest.{quote(c)}").alias(c) for c in carried],
        F.col("__latest.__o").alias(order_column),
        F.col(count_as).cast("bigint").alias(count_as),
    )


def replace_keys_from(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Target rows after taking every key the source holds from the source.

    Returns the promoted rows and a one-row report of keys ``inserted``
    (source only), ``replaced`` (both) and ``kept`` (target only).
    Keys compare exactly (plain equality on non-NULL key columns).
    """
    source_keys = source.select(*_cols(keys)).distinct()
    kept = target.join(source_keys, on=list(keys), how="left_anti")
    promoted = source.unionByName(kept.select(*source.columns))
    tagged = source.select(*_cols(keys), F.lit(1).alias("__s"), F.lit(0).alias("__t")).unionByName(
        target.select(*_cols(keys), F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    )
    presence = tagged.groupBy(*_cols(keys)).agg(F.max("__s").alias("s"), F.max("__t").alias("t"))
    report = presence.agg(
        F.count(F.when((F.col("s") == 1) & (F.col("t") == 0), 1)).alias("inserted"),
        F.count(F.when((F.col("s") == 1) & (F.col("t") == 1), 1)).alias("replaced"),
        F.count(F.when((F.col("s") == 0) & (F.col("t") == 1), 1)).alias("kept"),
    )
    return promoted, report


def new_or_changed(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    change_column: str = "change",
    target_prefix: str = "target_",
) -> DataFrame:
    """Source rows the target lacks (``missing``) or holds with other values (``changed``).

    Rows join on ``keys`` (plain equality); values compare NULL-safely.  Each
    output row carries the source row, the change label and the target's
    compared values prefixed with ``target_prefix`` (NULL when missing).
    Keys are expected to be unique on each side.
    """
    tgt = target.select(
        *_cols(keys),
        *[F.col(quote(c)).alias(target_prefix + c) for c in compared],
        F.lit(True).alias("__present"),
    )
    joined = source.join(tgt, list(keys), "left")
    differs = reduce(
        lambda a, b: a | b, [~F.col(quote(c)).eqNullSafe(F.col(quote(target_prefix + c))) for c in compared]
    )
    change = F.when(F.col("__present").isNull(), F.lit("missing")).when(differs, F.lit("changed"))
    return joined.withColumn(change_column, change).where(F.col(change_column).isNotNull()).drop("__present")

"""Mixing sources to target weights through a splitting tree of block quotas.

Each source gets a word target and from it an exact quota of blocks, stretches
of equal length along the source's documents in random order.  A tree over
the output shards then splits the quotas: at every node the left half of the
shards draws its blocks from all sources together without replacement (a
multivariate hypergeometric draw), the right half gets the rest.  At the
leaves each shard holds an exact number of blocks of each source.  A
permutation of the block numbers turns these counts into disjoint sets of
blocks, and every shard is shuffled on its own.

Documents only ever move by (source, hash bin) and by output shard, so a
source holding a third of all rows is spread over as many tasks as the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import materialize

# Documents of one source are ordered by hash inside this many hash bins.
BINS = 1024
# Blocks per output shard: a source's quota is exact to half a block.
BLOCKS_PER_SHARD = 16_384
# A prime above any number of blocks, so multiplying by it permutes the blocks of every source.
PERMUTING_PRIME = 2_147_483_647


def cycled_weights(df: DataFrame, source: str, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: weights repeat along the sources by code point, NULL last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    # One row per source.
    return df.select(source).distinct().select(source, F.get(weights, place).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, source: str, share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for ``share`` times all words.

    No target exceeds ``most`` times its source's size; what a source can't
    give is shared among the others by weight.  That is one common factor
    on the weights: the first, in the order in which sources reach their limit,
    that the next source can follow.
    """
    w = Window.orderBy("__limit_at", source)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    onward = w.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limits = (
        sizes.join(weights.withColumnRenamed(source, "__s"), F.col(source).eqNullSafe(F.col("__s")))
        .drop("__s")
        .withColumn("__most", F.col("source_size") * F.lit(float(most)))
        .withColumn("__limit_at", F.when(F.col("weight") > 0, F.col("__most") / F.col("weight")).otherwise(F.lit(0.0)))
        .withColumn("__total", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    factor = F.try_divide(
        F.col("__total") - F.coalesce(F.sum("__most").over(before), F.lit(0.0)), F.sum("weight").over(onward)
    )
    return (
        limits.withColumns({"__factor": factor, "__place": F.row_number().over(w)})
        .withColumn(
            "__common",
            F.min(F.when(F.col("__factor") <= F.col("__limit_at"), F.struct("__place", "__factor"))).over(everything)["__factor"],
        )
        .select(
            source,
            "source_size",
            F.when(F.col("weight") <= 0, F.lit(0.0))
            .otherwise(F.least(F.col("__most"), F.coalesce(F.col("__common") * F.col("weight"), F.col("__most"))))
            .alias("target"),
        )
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!) to about ten digits: Stirling's series eight steps higher, then back down."""
    x = n + F.lit(8.0)
    steps = n + 1.0
    for k in range(2, 9):
        steps = steps * (n + float(k))
    series = x * F.log(x) - x + 0.5 * F.log(x * 6.283185307179586) + 1.0 / (12.0 * x) - 1.0 / (360.0 * x * x * x)
    return series - F.log(steps)


def _draw(good: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items, taken from ``total`` without replacement, are among ``good``.

    Inverts the hypergeometric distribution over all values within ten
    standard deviations of the mean; what lies beyond has no weight in doubles.
    """
    g, t, d = (c.cast("double") for c in (good, total, drawn))
    mean = F.try_divide(g * d, t)
    spread = 10 * F.sqrt(F.greatest(F.lit(0.0), F.try_divide(mean * (t - g) * (t - d), t * F.greatest(t - 1, F.lit(1.0))))) + 10
    low = F.greatest(F.lit(0.0), d - (t - g), F.floor(mean - spread).cast("double")).cast("bigint")
    high = F.least(g, d, F.ceil(mean + spread).cast("double")).cast("bigint")
    constant = (
        _log_factorial(g) + _log_factorial(t - g) + _log_factorial(d) + _log_factorial(t - d) - _log_factorial(t)
    )

    def step(state: Column, k: Column) -> Column:
        x = k.cast("double")
        chance = F.exp(
            constant - _log_factorial(x) - _log_factorial(g - x) - _log_factorial(d - x) - _log_factorial(t - g - d + x)
        )
        return F.struct(
            (state["sum"] + chance).alias("sum"),
            F.when(state["sum"] < uniform, k).otherwise(state["pick"]).alias("pick"),
        )

    start = F.struct(F.lit(0.0).alias("sum"), low.alias("pick"))
    return F.when(t <= 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(F.sequence(low, high), start, step, lambda s: s["pick"])
    )


def split_quotas(quotas: DataFrame, source: str, shards: int, seed: int) -> DataFrame:
    """``(source, blocks, bounds)``: where each shard's share of a source's blocks ends.

    ``quotas`` has one row per source with its number of ``blocks``; each tree
    node is one row holding one count per source.
    """
    node = quotas.agg(
        F.sort_array(F.collect_list(F.struct(F.col(source).isNull().alias("last"), F.col(source).alias("source"), "blocks"))).alias("sources")
    ).select(
        F.lit(0).alias("lo"),
        F.lit(shards).alias("hi"),
        F.col("sources.source").alias("names"),
        F.col("sources.blocks").alias("counts"),
        F.aggregate("sources.blocks", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("all"),
    )
    while_open = max(1, shards - 1).bit_length()
    for _ in range(while_open):
        middle = F.expr("(lo + hi + 1) div 2").cast("int")
        total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
        # The left shards' exact part of all blocks.
        wanted = F.expr(f"(`all` * middle) div {shards} - (`all` * lo) div {shards}")

        def pick(state: Column, item: Column) -> Column:
            uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("lo"), F.col("hi"), F.size(state["taken"])), F.lit(1 << 53)) + 0.5) / float(1 << 53)
            k = _draw(item, state["left"], state["wanted"], uniform)
            return F.transform(
                F.array(k),
                lambda k: F.struct(
                    (state["left"] - item).alias("left"),
                    (state["wanted"] - k).alias("wanted"),
                    F.concat(state["taken"], F.array(k)).alias("taken"),
                ),
            )[0]

        start = F.struct(total.alias("left"), F.col("wanted").alias("wanted"), F.array().cast("array<bigint>").alias("taken"))
        node = (
            node.withColumn("middle", middle)
            .withColumn("wanted", wanted)
            .withColumn("taken", F.aggregate("counts", start, pick, lambda s: s["taken"]))
            .select(
                "names",
                "all",
                # Unpacking through inline keeps the draw from being repeated for each use.
                F.inline(F.array(F.struct("lo", "middle", "hi", "counts", "taken"))),
            )
            .select(
                "names",
                "all",
                F.inline(
                    F.when(
                        F.col("hi") - F.col("lo") > 1,
                        F.array(
                            F.struct(F.col("lo").alias("lo"), F.col("middle").alias("hi"), F.col("taken").alias("counts")),
                            F.struct(
                                F.col("middle").alias("lo"),
                                F.col("hi").alias("hi"),
                                F.zip_with("counts", "taken", lambda c, t: c - t).alias("counts"),
                            ),
                        ),
                    ).otherwise(F.array(F.struct("lo", "hi", "counts")))
                ),
            )
        )
    leaves = node.select("lo", F.inline(F.arrays_zip(F.col("names").alias("__name"), F.col("counts").alias("count"))))
    ends = leaves.groupBy("__name").agg(F.sort_array(F.collect_list(F.struct("lo", "count"))).alias("leaves"))
    bounds = F.transform(
        "leaves",
        lambda leaf: F.aggregate(
            F.filter("leaves", lambda x: x["lo"] <= leaf["lo"]), F.lit(0).cast("bigint"), lambda a, x: a + x["count"]
        ),
    )
    return ends.select(F.col("__name").alias(source), F.element_at(bounds, -1).alias("blocks"), bounds.alias("bounds"))


def assign_copies(
    df: DataFrame,
    weights: DataFrame,
    id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Every input row with ``source_size``, its source's ``target`` and its ``copies``.

    ``copies`` is an array of ``(shard, place)``, one for each time the mix
    takes the row: empty when it is left out, never longer than ``most``
    rounded up.  The same rows, sizes and seed give the same mix.  Rows without
    a source form a source of their own; NULL sizes count as 0.  Columns named
    like the three new ones are replaced.
    """
    columns = [c for c in df.columns if c not in ("source_size", "target", "copies")]
    order = F.xxhash64(F.lit(seed), F.col(id))
    rows = df.select(*columns).withColumns(
        {
            "__words": F.coalesce(F.col(size).cast("bigint"), F.lit(0)),
            "__order": order,
            "__bin": F.pmod(F.shiftright(order, 40), F.lit(BINS)).cast("int"),
        }
    )
    bins = materialize(rows.groupBy(source, "__bin").agg(F.sum("__words").alias("words")), "mix_bins")
    sizes = bins.groupBy(source).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights.select(source, "weight"), source, share, most)
    block = F.greatest(F.lit(1.0), F.sum("target").over(Window.partitionBy(F.lit(0))) / float(shards * BLOCKS_PER_SHARD))
    planned = materialize(
        targets.withColumn("__block", block).withColumn("blocks", F.round(F.col("target") / F.col("__block")).cast("bigint")),
        "mix_targets",
    )
    split = split_quotas(planned.select(source, "blocks"), source, shards, seed).withColumnRenamed(source, "__name")
    # One row per source; Spark broadcasts the saved table when its size allows.
    plan = materialize(
        planned.drop("blocks")
        .join(split, F.col(source).eqNullSafe(F.col("__name")))
        .drop("__name")
        .withColumnsRenamed({source: "__source", "blocks": "__blocks", "bounds": "__bounds"}),
        "mix_plan",
    )
    starts = bins.select(
        F.col(source).alias("__source"),
        F.col("__bin").alias("__b"),
        F.coalesce(
            F.sum("words").over(Window.partitionBy(source).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
    ).join(plan.withColumnRenamed("__source", "__p"), F.col("__source").eqNullSafe(F.col("__p"))).drop("__p")
    inside = Window.partitionBy(source, "__bin").orderBy("__order", id)
    placed = rows.withColumn("__end", F.sum("__words").over(inside)).join(
        starts, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__bin") == F.col("__b"))
    )
    middle = F.col("__before") + F.col("__end") - F.col("__words") / 2.0

    def copy(turn: Column) -> Column:
        number = F.floor((middle + turn * F.col("source_size")) / F.col("__block")).cast("bigint")
        shuffled = F.pmod(number * F.lit(PERMUTING_PRIME) + F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 31)), F.col("__blocks"))
        return F.when(
            number < F.col("__blocks"),
            F.struct(
                F.size(F.filter("__bounds", lambda end: end <= shuffled)).alias("shard"),
                F.xxhash64(F.lit(seed), F.col(id), turn).alias("place"),
            ),
        )

    turns = range(max(1, int(-(-most // 1))))
    copies = F.array_compact(F.array(*[copy(F.lit(t)) for t in turns]))
    return placed.select(*columns, "source_size", "target", copies.alias("copies"))


def mix(assigned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mixed rows: one for each copy, in shard order and shuffled inside each shard.

    Shards are ranges of the output's partitions, so a large shard spans
    several tasks and files.
    """
    copies = assigned.select(*columns, F.explode("copies").alias("__copy"))
    return (
        copies.repartitionByRange("__copy.shard", "__copy.place")
        .sortWithinPartitions("__copy.shard", "__copy.place")
        .select(*columns, F.col("__copy.shard").alias("shard"))
    )

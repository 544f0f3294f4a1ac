"""Invented tables in which values are as frequent as in a real one.

Each column is drawn on its own from the value counts of the source.  A draw is
a hash of the row's number, the seed and the column, so rows don't depend on
how the work is divided.  To find the value that a draw means, the counts laid
end to end are cut into equal cells: a draw's cell is one division away and
holds few values, which makes the lookup a plain equality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import materialize

# Values are laid out group by group, and found through at most this many cells a column.
GROUPS = 1024
MOST_CELLS = 10_000
_DIGITS = "decimal(38,0)"


def _draw(seed: int, field: str, below: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed), F.lit(field)), F.lit(below))


def _value_ends(source: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """``(field, value, start, beyond)``: the stretch that each value's rows take, one after another."""
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), value.cast("string").alias("value")) for name, value in fields.items()])
    counts = source.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    grouped = materialize(counts.withColumn("group", F.pmod(F.xxhash64("value"), F.lit(GROUPS))), "value_counts")
    before = Window.partitionBy("field").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)  # over GROUPS rows
    totals = grouped.groupBy("field", "group").agg(F.sum("n").alias("n"))
    offsets = totals.select("field", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("field", "group").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = grouped.withColumn("end", F.sum("n").over(within)).join(offsets, ["field", "group"])
    beyond = F.col("offset") + F.col("end")
    return placed.select("field", "value", (beyond - F.col("n")).alias("start"), beyond.alias("beyond"))


def unused_prefix(source: DataFrame, columns: Sequence[str]) -> str:
    """A prefix that no value of these columns starts with."""
    taken = [F.max(F.expr(f"try_cast(regexp_extract(`{c}`, '^invented([0-9]+)_', 1) AS {_DIGITS})")) for c in columns]
    return f"invented{max((int(n) for n in source.agg(*taken).first() if n is not None), default=0) + 1}_"


def invent_rows(
    source: DataFrame, rows: int, seed: int, names: Sequence[str] = (), texts: Sequence[str] = (), times: Sequence[str] = ()
) -> DataFrame:
    """``rows`` invented rows with the columns of ``source``.

    A column holds the source's values in the source's shares, NULL included,
    give or take the chance of independent draws (a standard deviation of at most
    0.5 / sqrt(rows)); how values combine in a row is left to chance.
    ``names`` hold invented names instead, never NULL and about as many
    different ones as the source has; ``texts`` invented texts with the
    source's lengths (short ones grow to hold their prefix) and NULLs;
    ``times`` moments between the earliest and the latest given one, and NULLs.
    No invented name or text occurs in its source column.  An empty source gives no rows.
    """
    spark = source.sparkSession
    kept = [c for c in source.columns if c not in (*names, *texts, *times)]
    measures = {f"names:{c}": F.approx_count_distinct(c) for c in names}
    for c in times:
        micros = F.unix_micros(F.col(c).cast("timestamp"))
        measures |= {f"given:{c}": F.count(c), f"first:{c}": F.min(micros), f"last:{c}": F.max(micros)}
    facts = source.agg(F.count(F.lit(1)).alias("n"), *[m.alias(k) for k, m in measures.items()]).first()
    total = facts["n"]
    if not total or rows <= 0:
        return source.limit(0)
    prefix = unused_prefix(source, [*names, *texts]) if names or texts else ""

    fields = {c: F.col(c) for c in kept} | {c: F.char_length(c) for c in texts}
    drawn = spark.range(rows)
    if fields:
        ends = materialize(_value_ends(source, fields), "value_ends")
        different = {r.field: r["count"] for r in ends.groupBy("field").count().collect()}  # one row a column
        for c in fields:
            width = -(-total // min(different[c], MOST_CELLS))
            cells = F.sequence(F.expr(f"start div {width}"), F.expr(f"(beyond - 1) div {width}"))
            slots = (
                ends.where(F.col("field") == c)
                .select(F.explode(cells).alias("cell"), "beyond", "value")
                .groupBy("cell")
                .agg(F.array_sort(F.collect_list(F.struct("beyond", "value"))).alias("slots"))
            )
            place = _draw(seed, c, total)
            found = F.filter("slots", lambda s: s["beyond"] > F.col("place"))[0]["value"]
            placed = drawn.withColumn("place", place).withColumn("cell", F.expr(f"place div {width}")).join(slots, "cell")
            drawn = placed.withColumn(f"value:{c}", found).drop("cell", "place", "slots")

    def value(c: str) -> Column:
        if c in names:
            return F.concat(F.lit(prefix), _draw(seed, c, max(1, facts[f"names:{c}"])).cast("string"))
        if c in texts:
            length = F.col(f"value:{c}").cast("int")
            content = F.concat(F.lit(prefix), F.lower(F.hex(F.xxhash64("id", F.lit(seed), F.lit(f"text:{c}")))))
            return F.when(length.isNotNull(), F.rpad(content, F.greatest(length, F.lit(len(prefix) + 1)), "."))
        if c in times:
            if not facts[f"given:{c}"]:
                return F.lit(None)
            first, last = facts[f"first:{c}"], facts[f"last:{c}"]
            moment = F.timestamp_micros(F.lit(first) + _draw(seed, f"time:{c}", last - first + 1))
            return F.when(_draw(seed, c, total) < facts[f"given:{c}"], moment)
        return F.col(f"value:{c}")

    return drawn.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in source.schema])

"""Exact deduplication that stays even when one text fills a third of the table.

Documents are equal when their texts agree after deleting white space.
Grouping runs in three steps, and each one compares the full text, never the
digest alone:

1. every task first merges the equal texts it holds itself;
2. what is left is merged by (digest, salt, text), where the salt spreads one
   digest over several tasks;
3. the salts' winners, at most one per salt and text, are merged per text.

So no task ever receives the members of a large group, only one row for each
task or salt that saw it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import whole_text, without_white_space
from tessera.workspace import materialize

SALTS = 16


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)


def equal_text_groups(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    salts: int = SALTS,
) -> DataFrame:
    """One row per input row: ``(id, digest, keep_id, group_size, kept)``.

    ``keep_id`` is the id of the group's longest original text (code points),
    the smallest id among equally long ones; it is NULL only when no row with
    an id is as long.  NULL and empty texts are equal to white space alone.  Rows repeated with the same id and text count
    towards ``group_size`` and are all marked ``kept`` when their id wins.
    Only ``id`` and ``text`` are read, so other columns may have any name.
    A digest shared by different texts (a weak ``digest``) does not merge them.
    """
    content = without_white_space(F.col(text))
    rows = df.select(
        F.col(id).alias("id"),
        content.alias("content"),
        F.struct(
            (-F.char_length(whole_text(F.col(text)))).alias("rank"), F.col(id).isNull().alias("nameless"), F.col(id).alias("id")
        ).alias("best"),
    ).withColumn("digest", digest(F.col("content")))

    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("members"))
    )
    # Partitioned by digest alone, the rows serve both aggregations below.
    texts = (
        salted.repartition(F.col("digest"))
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("members").alias("members"))
    )
    variants = texts.groupBy("digest").agg(
        F.collect_list(F.struct("content", F.col("best.id").alias("keep_id"), F.col("members").alias("group_size"))).alias("texts")
    )
    # A digest of one text needs that text no longer: the comparison is done.
    groups = materialize(
        variants.select(
            "digest",
            F.inline(
                F.when(F.size("texts") > 1, F.col("texts")).otherwise(
                    F.transform(
                        "texts",
                        lambda t: F.struct(
                            F.lit(None).cast("string").alias("content"),
                            t["keep_id"].alias("keep_id"),
                            t["group_size"].alias("group_size"),
                        ),
                    )
                )
            ),
        ),
        "equal_texts",
    )
    members = rows.select("id", "digest").join(groups.where("content IS NULL").drop("content"), "digest")
    shared = groups.where("content IS NOT NULL")
    if not shared.isEmpty():
        members = members.unionByName(
            rows.select("id", "digest", "content").join(shared, ["digest", "content"]).drop("content")
        )
    return members.select(
        F.col("id").alias(id),
        "digest",
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_equal_texts(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's columns, one row for each distinct text: the longest original, with or without an id."""
    winners = equal_text_groups(df, id, text).where("kept").select(F.col(id).alias("__keep"), F.col("digest").alias("__kept"))
    keyed = df.withColumn("__digest", sha256_hex(without_white_space(F.col(text)))).withColumn("__id", F.col(id))
    winner = F.col("__id").eqNullSafe(F.col("__keep")) & (F.col("__digest") == F.col("__kept"))
    return (
        keyed.join(winners.distinct(), winner, "left_semi")
        # Rows without an id, or with a repeated one, can be equal and still differ in length.
        .groupBy("__digest")
        .agg(F.max_by(F.struct(*df.columns), F.char_length(whole_text(F.col(text)))).alias("__row"))
        .select("__row.*")
    )

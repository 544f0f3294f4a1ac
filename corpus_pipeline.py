"""A corpus pipeline: toxic texts and copies go, sources are mixed, and the result is tokenized.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; the result
is saved as Parquet and read again as the next stage's ``docs``.  All stages but
the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import limited_batches
from tessera.llm.bpe import checked_ids
from tessera.llm.columns import word_count
from tessera.llm.exact_dedup import drop_equal_texts
from tessera.llm.jobs import TOXIC_FROM, byte_bpe_file, score_toxicity
from tessera.llm.mixing import assign_copies, cycled_weights, mix
from tessera.llm.simhash import drop_near_duplicates
from tessera.sources.tables import load_table
from tessera.workspace import materialize


def without_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return score_toxicity(spark, docs, folder).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def without_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return drop_equal_texts(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes over three-word shingles link within 3 bits."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix of 1.5 times the words, weighing sources 3, 1 and 2 in turn; documents recur at most twice."""
    sized = docs.withColumn("__size", word_count(F.col("text")))
    assigned = assign_copies(sized, cycled_weights(docs, "source", (3, 1, 2)), size="__size")
    return mix(assigned, docs.columns).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids, and whether decoding these gives the text back."""
    checked = docs.withColumn("__ids", checked_ids(F.col("text"), byte_bpe_file()))
    return checked.select(*docs.columns, "__ids.token_ids", "__ids.restored")


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact_dedup", without_equal_texts),
    ("near_dedup", without_near_duplicates),
    ("mixing", mixed_sources),
    ("tokenizing", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = load_table(spark, folder, "documents")
    with limited_batches(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, folder), name)
    return docs

"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import decode_ids, encode_texts
from tessera.llm.columns import whole_text, word_count
from tessera.llm.exact_dedup import equal_text_groups
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.mixing import assign_copies, cycled_weights
from tessera.llm.packing import pack
from tessera.llm.sharding import contiguous_shards
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.substring_dedup import drop_repeated_substrings
from tessera.llm.toxicity import fit_toxicity, toxicity
from tessera.llm.whitening import quantized, whiten
from tessera.llm.window_dedup import drop_repeated_passages
from tessera.llm.word_bpe import id_type, packed_ids
from tessera.sources.tables import load_table


# Documents score as toxic from here on.
TOXIC_FROM = 0.3
# The id that ends each document in packed sequences.
DOCUMENT_END = 1


def held_out(id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring accuracy: a quarter of all ids."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a toxicity ``score``, learned from the folder's labels outside the held-out quarter."""
    labels = load_table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    return docs.withColumn("score", toxicity(F.col("text"), fit_toxicity(docs, labels)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    scored = score_toxicity(spark, load_table(spark, folder, "documents").select("doc_id", "text"), folder)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of 1.5 times the corpus takes each document.

    Sources weigh 3, 1 and 2 in turn; none gives more than twice its words.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weights = cycled_weights(docs, "source", (3, 1, 2))
    mixed = assign_copies(docs, weights)
    return mixed.select(
        "doc_id",
        "size",
        F.col("source_size").cast("bigint").alias("source_size"),
        "target",
        (F.col("size") * F.size("copies")).cast("bigint").alias("taken"),
        F.col("copies.shard").alias("shards"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of near-equal bytes, in document order."""
    text = whole_text(F.col("text"))
    docs = load_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return contiguous_shards(docs, 8, "size", ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    groups = equal_text_groups(load_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over three-word shingles and the groups that they link within 3 bits."""
    groups = near_duplicate_groups(load_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, byte_bpe_file()).select("doc_id", "token_ids")
    decoded = decode_ids(encoded, byte_bpe_file())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of 40 characters or more that five documents share."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occurred before."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that any repeated string of 200 bytes covers."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 16 components of the largest variance, each scaled to variance one."""
    embeddings = load_table(spark, folder, "embeddings")
    return whiten(embeddings.select("vec_id", quantized(F.col("embedding")).alias("x")), "x", components=16)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in training sequences of 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        word_bpe = f.read()
    ids = packed_ids(F.col("text"), word_bpe, end=DOCUMENT_END)
    docs = load_table(spark, folder, "documents").select("doc_id", ids.alias("ids"))
    pieces = pack(docs, window=2048, id_type=id_type(word_bpe))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("total").alias("doc_tokens"), "sequence_id", "offset"
    )

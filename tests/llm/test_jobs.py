"""The corpus jobs and the pipeline over whole tables, a small one and an empty one."""

from __future__ import annotations

import hashlib
import os
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jobs
from tessera.llm.batches import limited_batches
from tessera.sources.tables import load_table

pytestmark = pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")), reason="TOKENIZER_DIR holds no tokenizers"
)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in load_table(spark, small, "documents").collect()}


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings"):
        load_table(spark, small, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_columns_of_single_jobs(spark, small, texts):
    for r in jobs.shard_documents(spark, small).collect():
        content = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(content) + 1, crc32(content), "bytes", None)
    for r in jobs.tokenized_documents(spark, small).collect():
        assert r.decoded_sha256 == sha(texts[r.doc_id])
    for r in jobs.mix_documents(spark, small).collect():
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
    pieces = jobs.packed_documents(spark, small).collect()
    totals = {r.doc_id: r.doc_tokens for r in pieces}
    assert set(totals) == set(texts) and sum(r.length for r in pieces) == sum(totals.values())


def test_empty_tables(spark, empty):
    for job in (
        jobs.toxic_documents, jobs.mix_documents, jobs.shard_documents, jobs.equal_documents, jobs.near_duplicate_documents,
        jobs.tokenized_documents, jobs.documents_without_shared_lines, jobs.documents_without_repeated_passages,
        jobs.documents_without_repeated_substrings, jobs.whitened_embeddings, jobs.packed_documents,
    ):
        assert job(spark, empty).collect() == [], job.__name__


def test_pipeline(spark, small, texts):
    out = corpus_pipeline.run(spark, small).collect()
    assert out and all(r.restored and texts[r.doc_id] == (r.text or "") for r in out)
    assert corpus_pipeline.tokenized(spark, load_table(spark, small, "documents"), small).columns[-2:] == ["token_ids", "restored"]


def test_workers_get_long_texts_a_few_at_a_time(spark):
    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 1000).alias("text"))
    with limited_batches(spark, 1 << 20):
        assert texts.select(together("text").alias("n")).agg(F.max("n")).first()[0] < 1500
    assert texts.select(together("text").alias("n")).agg(F.max("n")).first()[0] == 3000

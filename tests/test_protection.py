"""Column protection: cipher vectors, token shape, failure modes, key handling and the protection jobs."""

from __future__ import annotations

import base64
import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators import protect
from tessera.sources.tables import load_table

KEY16 = bytes(range(16))
# The published AES-GCM example: nonce 000102..0b, text "Hello, World!", key 000102..0f.
VECTOR = "AAECAwQFBgcICQoL2wnLogk31wMkoA3uF5YwjGbhrX04XjhhBqpXUGg="


def texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")


def test_known_vector_decrypts(spark):
    keys = protect.key_frame(spark, KEY16, "k")
    df = spark.createDataFrame([(1, VECTOR)], "id int, v string")
    assert protect.decrypt_columns(df, ["v"], keys, "k").first().v == "Hello, World!"


@pytest.mark.parametrize("text", ["", "a", "x" * 29, "x" * 30, "Hello, World!", "é€😀", "  blanks  "])
def test_token_round_trip_and_length(spark, text):
    keys = protect.key_frame(spark, KEY16, "k")
    tok = protect.encrypt_columns(texts(spark, [text]), ["v"], keys, "k").first().v
    assert "\n" not in tok and "\r" not in tok
    n = len(text.encode("utf-8"))
    assert len(tok) == 4 * math.ceil((n + 28) / 3)
    raw = base64.b64decode(tok)
    assert len(raw) == 12 + n + 16
    back = protect.decrypt_columns(spark.createDataFrame([(0, tok)], "id int, v string"), ["v"], keys, "k")
    assert back.first().v == text


def test_null_stays_null_and_equal_values_differ(spark):
    keys = protect.key_frame(spark, KEY16, "k")
    df = spark.range(300).select(F.col("id").cast("int").alias("id"), F.lit("same").alias("v"), F.lit(None).cast("string").alias("w"))
    out = protect.encrypt_columns(df, ["v", "w"], keys, "k").collect()
    assert len({r.v for r in out}) == 300
    assert all(r.w is None for r in out)


def test_wrong_key_and_altered_token(spark):
    keys = protect.key_frame(spark, KEY16, "k")
    other = protect.key_frame(spark, bytes(16), "other")
    tok = protect.encrypt_columns(texts(spark, ["secret"]), ["v"], keys, "k").first().v
    altered = tok[:19] + ("B" if tok[19] == "A" else "A") + tok[20:]
    df = spark.createDataFrame([(0, tok), (1, altered)], "id int, v string")
    with pytest.raises(Exception):
        protect.decrypt_columns(df.where("id = 0"), ["v"], other, "other").collect()
    with pytest.raises(Exception):
        protect.decrypt_columns(df.where("id = 1"), ["v"], keys, "k").collect()
    lenient = {r.id: r.v for r in protect.decrypt_columns(df, ["v"], keys, "k", on_error="null").collect()}
    assert lenient == {0: "secret", 1: None}


def test_key_bytes_stay_out_of_plans(spark):
    key = bytes(range(100, 132))
    keys = protect.key_frame(spark, key, "k")
    plan = protect.encrypt_columns(texts(spark, ["x"]), ["v"], keys, "k")._jdf.queryExecution().toString()
    for form in (key.hex(), key.hex().upper(), base64.b64encode(key).decode()):
        assert form not in plan


def test_keyring_alias_checks(spark, sf001):
    keyring = load_table(spark, sf001, "keyring")
    df = spark.createDataFrame([(1, "x", "alias/hr-pii-aes"), (2, "y", "alias/hr-pii-aes-2024")], "id int, v string, a string")
    with pytest.raises(ValueError):
        protect.keyring_encrypt(df, ["v"], keyring, alias_column="a")
    with pytest.raises(ValueError):
        protect.keyring_encrypt(df, ["v"], keyring, alias="alias/test-aes")
    ok = df.where("id = 1")
    token = protect.keyring_encrypt(ok, ["v"], keyring, alias_column="a")
    assert protect.keyring_decrypt(token, ["v"], keyring, alias="alias/hr-pii-aes").first().v == "x"


def test_rotation_reencrypts_under_new_key(spark):
    keys = protect.key_frame(spark, KEY16, "old").unionByName(protect.key_frame(spark, bytes(range(32)), "new"))
    df = protect.encrypt_columns(texts(spark, ["a", None, ""]), ["v"], keys, "old")
    rotated = protect.reencrypt_columns(df, ["v"], keys, "old", "new")
    back = {r.id: r.v for r in protect.decrypt_columns(rotated, ["v"], keys, "new").collect()}
    assert back == {0: "a", 1: None, 2: ""}
    with pytest.raises(Exception):
        protect.decrypt_columns(rotated.where("id = 0"), ["v"], keys, "old").collect()


def test_envelope_round_trip(spark):
    gen = spark._jvm.java.security.KeyPairGenerator.getInstance("RSA")
    gen.initialize(2048)
    pair = gen.generateKeyPair()
    kf = spark._jvm.java.security.KeyFactory.getInstance("RSA")
    cls = spark._jvm.java.lang.Class.forName
    public = bytes(kf.getKeySpec(pair.getPublic(), cls("java.security.spec.X509EncodedKeySpec")).getEncoded())
    private = bytes(kf.getKeySpec(pair.getPrivate(), cls("java.security.spec.PKCS8EncodedKeySpec")).getEncoded())
    df = texts(spark, ["123-45-6789", None, "x"])
    sealed = protect.envelope_encrypt(spark, df, ["v"], public).cache()
    wrapped = {r.wrapped_key for r in sealed.collect()}
    assert len(wrapped) == 1
    data_key = protect.unwrap_key(spark, private, base64.b64decode(wrapped.pop()))
    assert len(data_key) == 32
    opened = {r.id: r.v for r in protect.envelope_decrypt(spark, sealed, ["v"], private).collect()}
    assert opened == {0: "123-45-6789", 1: None, 2: "x"}


def test_tokens_are_counted_under_the_first_key_that_fits(spark):
    """Made-up keys: one stands in the ring twice, one is lost, and a cell that is no token fits none."""
    a, b, lost = (protect.key_frame(spark, bytes([n]) * 32, name) for n, name in enumerate(("a", "b", "lost")))
    ring = a.unionByName(b).unionByName(protect.key_frame(spark, bytes([1]) * 32, "c"))
    rows = spark.range(60).select("id", F.when(F.col("id") >= 5, F.col("id")).alias("v"))
    by_row = rows.withColumn("k", F.when(F.col("id") < 10, "a").when(F.col("id") < 53, "b").otherwise("lost"))
    tokens = protect.encrypt_columns(by_row, ["v"], a.unionByName(b).unionByName(lost), F.col("k")).select("v")
    tokens = tokens.unionByName(spark.createDataFrame([("no token",)], "v string"))
    counted = protect.count_tokens_by_key(tokens, ["v"], ring)
    assert {tuple(r) for r in counted.collect()} == {("v", "a", 5), ("v", "b", 43), ("v", None, 8)}
    # Keys after the one that fits aren't tried.
    assert "lambda" not in counted._jdf.queryExecution().optimizedPlan().toString()

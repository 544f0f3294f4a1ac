"""Column protection with AES-GCM tokens, key rings and RSA-wrapped data keys.

A token is the standard base64 text (no line breaks) of a random 12-byte
nonce, the AES-GCM ciphertext of the value's UTF-8 text, and the 16-byte tag,
with no associated data.  Spark's ``aes_encrypt(..., 'GCM')`` produces exactly
that layout in the JVM, so no Python worker touches a value.

Keys never appear in query plans: a single key is read from the key frame
by a scalar subquery, evaluated once per query and shipped to the tasks as
its result; keys chosen per row arrive through a broadcast equi-join on the
key alias.  Either way the key is not a literal, so Catalyst cannot
constant-fold an encryption into one token shared by many rows.  Each column
is encrypted by exactly one expression, so two equal values get different
tokens.
"""

from __future__ import annotations

import base64
import functools
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import bounded_broadcast, evaluate_once, quote

KEY = "__key"
KEY_ALIAS = "__key_alias"
# Key rings are configuration; more keys than this are joined without a broadcast.
MAX_BROADCAST_KEYS = 100_000
# Rows whose tokens decide which keys are tried first.
FIRST_TOKENS = 1_000


def decode_key(key_b64: Column) -> Column:
    """Key bytes from standard or URL-safe base64 text."""
    return F.unbase64(F.translate(key_b64, "-_", "+/"))


def keyring_keys(keyring: DataFrame, usable_only: bool = True) -> DataFrame:
    """``(key_alias, __key)`` for the symmetric keys of a keyring.

    With ``usable_only`` keys that are not enabled are left out.
    """
    keys = keyring.where(F.col("key_kind") == "symmetric")
    if usable_only:
        keys = keys.where(F.col("key_state") == "enabled")
    return keys.select(F.col("key_alias").alias(KEY_ALIAS), decode_key(F.col("key_b64")).alias(KEY))


def key_frame(spark: SparkSession, key: bytes, alias: str | None = None) -> DataFrame:
    """A one-row key frame for a caller's key; the bytes stay out of plan text."""
    alias = alias or f"run/{uuid.uuid4().hex}"
    return spark.createDataFrame([(alias, bytearray(key))], f"{KEY_ALIAS} string, {KEY} binary")


def alias_of(keys: DataFrame) -> str:
    """The alias of a one-row key frame."""
    return keys.select(KEY_ALIAS).first()[0]


def key_of(keys: DataFrame, alias: str) -> Column:
    """The key of ``alias`` as a scalar subquery: one value, computed once, never in plan text.

    More than one key under the alias fails the query; none gives NULL.
    """
    return keys.where(F.col(KEY_ALIAS) == alias).select(KEY).scalar()


def with_key(df: DataFrame, keys: DataFrame, alias: str | Column) -> DataFrame:
    """Attach the key of ``alias`` (a name, or a per-row alias column) as ``__key``."""
    if isinstance(alias, str):
        return df.withColumn(KEY_ALIAS, F.lit(alias)).withColumn(KEY, key_of(keys, alias))
    keyed = df.withColumn(KEY_ALIAS, alias)
    return keyed.join(bounded_broadcast(keys.select(KEY_ALIAS, KEY), MAX_BROADCAST_KEYS), KEY_ALIAS, "left")


def token(value: Column, key: Column | None = None) -> Column:
    """AES-GCM token of the value's text; NULL stays NULL, '' is encrypted."""
    key = F.col(KEY) if key is None else key
    return F.translate(F.base64(F.aes_encrypt(value.cast("string"), key, F.lit("GCM"))), "\r\n", "")


def plaintext(tok: Column, key: Column | None = None, on_error: str = "raise") -> Column:
    """Text inside a token.  A wrong key or altered token fails the job unless ``on_error='null'``."""
    key = F.col(KEY) if key is None else key
    if on_error == "null":
        return F.try_aes_decrypt(F.try_to_binary(tok, F.lit("base64")), key, F.lit("GCM")).cast("string")
    return F.aes_decrypt(F.unbase64(tok), key, F.lit("GCM")).cast("string")


def _require_key(df: DataFrame) -> DataFrame:
    """Fail the job on rows whose alias has no usable key, instead of writing NULL tokens."""
    return df.withColumn(
        KEY,
        F.when(F.col(KEY).isNotNull(), F.col(KEY)).otherwise(
            F.raise_error(F.concat(F.lit("no usable key for alias "), F.coalesce(F.col(KEY_ALIAS), F.lit("NULL"))))
        ),
    )


def encrypt_columns(df: DataFrame, columns: Sequence[str], keys: DataFrame, alias: str | Column) -> DataFrame:
    """Replace ``columns`` by tokens under the key of ``alias``; other columns pass through."""
    keyed = _require_key(with_key(df, keys, alias))
    return keyed.select(
        *[token(F.col(quote(c))).alias(c) if c in columns else F.col(quote(c)) for c in df.columns]
    )


def decrypt_columns(
    df: DataFrame,
    columns: Sequence[str],
    keys: DataFrame,
    alias: str | Column,
    types: Mapping[str, str] | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Replace token columns by their plaintext, cast to ``types[column]`` when given."""
    types = types or {}
    keyed = _require_key(with_key(df, keys, alias))

    def restored(c: str) -> Column:
        text = plaintext(F.col(quote(c)), on_error=on_error)
        if c in types:
            text = text.try_cast(types[c]) if on_error == "null" else text.cast(types[c])
        return text.alias(c)

    return keyed.select(*[restored(c) if c in columns else F.col(quote(c)) for c in df.columns])


def decrypt_alongside(
    df: DataFrame, columns: Sequence[str], keys: DataFrame, alias: str | Column, suffix: str = "_decrypted"
) -> DataFrame:
    """Keep every column and add ``<column>_decrypted`` for each token column."""
    keyed = _require_key(with_key(df, keys, alias))
    return keyed.select(
        *[F.col(quote(c)) for c in df.columns], *[plaintext(F.col(quote(c))).alias(c + suffix) for c in columns]
    )


def reencrypt_columns(
    df: DataFrame, columns: Sequence[str], keys: DataFrame, old_alias: str, new_alias: str
) -> DataFrame:
    """Tokens under ``old_alias`` replaced by fresh tokens of the same text under ``new_alias``.

    Decryption and encryption happen in one projection: plaintext exists only
    inside the expression and is never materialised.
    """
    keyed = df.withColumn("__old", key_of(keys, old_alias)).withColumn("__new", key_of(keys, new_alias))
    keyed = keyed.withColumn(
        "__old", F.coalesce(F.col("__old"), F.raise_error(F.lit(f"no usable key for alias {old_alias}")))
    ).withColumn("__new", F.coalesce(F.col("__new"), F.raise_error(F.lit(f"no usable key for alias {new_alias}"))))
    return keyed.select(
        *[
            token(plaintext(F.col(quote(c)), F.col("__old")), F.col("__new")).alias(c) if c in columns else F.col(quote(c))
            for c in df.columns
        ]
    )


def verify_tokens(df: DataFrame, columns: Sequence[str], keys: DataFrame, alias: str | Column) -> DataFrame:
    """Per token column: non-NULL tokens, tokens that decrypt and authenticate, others, NULLs.

    One aggregation over all columns; bad tokens are counted, never raised.
    """
    keyed = _require_key(with_key(df, keys, alias))
    aggs = []
    for i, c in enumerate(columns):
        tok = F.col(quote(c))
        ok = F.try_aes_decrypt(F.try_to_binary(tok, F.lit("base64")), F.col(KEY), F.lit("GCM")).isNotNull()
        aggs += [
            F.count(tok).alias(f"t{i}"),
            F.count_if(tok.isNotNull() & ok).alias(f"v{i}"),
            F.count_if(tok.isNull()).alias(f"n{i}"),
        ]
    wide = keyed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"t{i}").cast("bigint").alias("tokens"),
                F.col(f"v{i}").cast("bigint").alias("valid"),
                (F.col(f"t{i}") - F.col(f"v{i}")).cast("bigint").alias("invalid"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def count_tokens_by_key(df: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """``(column_name, key_alias, tokens)``: how many tokens open under each key, NULL for none of them.

    A token is tried under one key after another until one opens it, inside one
    expression, so no plaintext leaves it; ``keys`` is a key ring, small by nature.
    A key that doesn't fit costs far more than one that does, so a few tokens of each column
    tell which keys to try first; all others follow.  Counting combines map-side: one
    row per task, column and key is shuffled.
    """
    distinct = keys.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(KEY_ALIAS).alias(KEY_ALIAS))
    ring = distinct.agg(F.sort_array(F.collect_list(F.struct(KEY_ALIAS, KEY)))).scalar()
    places = range(distinct.count())

    def cells(rows: DataFrame, column: str) -> DataFrame:
        data = F.try_to_binary(F.col(quote(column)), F.lit("base64"))
        given = rows.where(F.col(quote(column)).isNotNull())
        return evaluate_once(given.select(F.lit(column).alias("column_name"), data.alias("data"), ring.alias("__ring")))

    def opening(order: Sequence[int]) -> Column:
        """The place in the ring of the first key, in this order, that opens the token; NULL for none."""
        opens = [F.try_aes_decrypt("data", F.get("__ring", F.lit(n))[KEY], F.lit("GCM")).isNotNull() for n in order]
        return F.coalesce(F.lit(None).cast("int"), *[F.when(fits, F.lit(n)) for n, fits in zip(order, opens)])

    counted = []
    for column in columns:
        first = cells(df.limit(FIRST_TOKENS), column).groupBy(opening(places).alias("n")).count().collect()
        often = {r["n"]: r["count"] for r in first}
        place = opening(sorted(places, key=lambda n: -often.get(n, 0)))
        counted.append(cells(df, column).select("column_name", F.get("__ring", place)[KEY_ALIAS].alias("key_alias")))
    return functools.reduce(DataFrame.unionByName, counted).groupBy("column_name", "key_alias").agg(F.count(F.lit(1)).alias("tokens"))


def check_aliases(df: DataFrame, alias_column: str, keyring: DataFrame) -> None:
    """Fail before any write if a row names an alias that is unknown, not symmetric or not enabled."""
    usable = keyring_keys(keyring).select(F.col(KEY_ALIAS).alias(alias_column))
    bad = df.select(alias_column).distinct().join(usable, alias_column, "left_anti").limit(5).collect()
    if bad:
        raise ValueError(f"unknown or unusable key aliases: {[r[0] for r in bad]}")


def _check_alias(keyring: DataFrame, alias: str) -> None:
    if keyring_keys(keyring).where(F.col(KEY_ALIAS) == alias).limit(1).count() == 0:
        raise ValueError(f"unknown or unusable key alias: {alias}")


def keyring_encrypt(
    df: DataFrame, columns: Sequence[str], keyring: DataFrame, alias: str | None = None, alias_column: str | None = None
) -> DataFrame:
    """Encrypt ``columns`` under a keyring key chosen by ``alias``, or per row by ``alias_column``.

    Aliases that are unknown, not symmetric or not enabled fail the call
    before any data is written.
    """
    if (alias is None) == (alias_column is None):
        raise ValueError("give exactly one of alias or alias_column")
    if alias_column is not None:
        check_aliases(df, alias_column, keyring)
        return encrypt_columns(df, columns, keyring_keys(keyring), F.col(alias_column))
    _check_alias(keyring, alias)
    return encrypt_columns(df, columns, keyring_keys(keyring), alias)


def keyring_decrypt(
    df: DataFrame,
    columns: Sequence[str],
    keyring: DataFrame,
    alias: str | None = None,
    alias_column: str | None = None,
    types: Mapping[str, str] | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Decrypt ``columns`` with the keyring key of ``alias``, or per row of ``alias_column``."""
    if (alias is None) == (alias_column is None):
        raise ValueError("give exactly one of alias or alias_column")
    chosen = F.col(alias_column) if alias_column is not None else alias
    return decrypt_columns(df, columns, keyring_keys(keyring), chosen, types, on_error)


# RSA-OAEP with SHA-256 for both the digest and MGF1.
def _oaep_cipher(spark: SparkSession, mode: str, der: bytes):
    jvm = spark._jvm
    security = jvm.java.security
    kf = security.KeyFactory.getInstance("RSA")
    cipher_cls = jvm.javax.crypto.Cipher
    cipher = cipher_cls.getInstance("RSA/ECB/OAEPPadding")
    params = jvm.javax.crypto.spec.OAEPParameterSpec(
        "SHA-256", "MGF1", security.spec.MGF1ParameterSpec.SHA256, jvm.javax.crypto.spec.PSource.PSpecified.DEFAULT
    )
    if mode == "wrap":
        key = kf.generatePublic(security.spec.X509EncodedKeySpec(bytearray(der)))
        cipher.init(cipher_cls.ENCRYPT_MODE, key, params)
    else:
        key = kf.generatePrivate(security.spec.PKCS8EncodedKeySpec(bytearray(der)))
        cipher.init(cipher_cls.DECRYPT_MODE, key, params)
    return cipher


def pem_to_der(pem: str | bytes) -> bytes:
    """DER bytes of a PEM block (SubjectPublicKeyInfo or PKCS8)."""
    text = pem.decode() if isinstance(pem, bytes) else pem
    body = "".join(line for line in text.strip().splitlines() if not line.startswith("-----"))
    return base64.b64decode(body)


def wrap_key(spark: SparkSession, public_key_der: bytes, data_key: bytes) -> bytes:
    """Encrypt a data key with an RSA public key (OAEP, SHA-256)."""
    return bytes(_oaep_cipher(spark, "wrap", public_key_der).doFinal(bytearray(data_key)))


def unwrap_key(spark: SparkSession, private_key_der: bytes, wrapped: bytes) -> bytes:
    """Recover a data key with the RSA private key."""
    return bytes(_oaep_cipher(spark, "unwrap", private_key_der).doFinal(bytearray(wrapped)))


def envelope_encrypt(
    spark: SparkSession, df: DataFrame, columns: Sequence[str], public_key_der: bytes, wrapped_column: str = "wrapped_key"
) -> DataFrame:
    """Encrypt columns under a fresh random 256-bit data key wrapped with an RSA public key.

    The data key is drawn once per call on the driver, wrapped once, and
    shipped to executors inside a one-row key frame; only its wrapped form is
    written, as ``wrapped_key`` on every row.
    """
    data_key = os.urandom(32)
    wrapped = base64.b64encode(wrap_key(spark, public_key_der, data_key)).decode()
    keys = key_frame(spark, data_key)
    return encrypt_columns(df, columns, keys, alias_of(keys)).withColumn(wrapped_column, F.lit(wrapped))


def envelope_decrypt(
    spark: SparkSession,
    df: DataFrame,
    columns: Sequence[str],
    private_key_der: bytes,
    wrapped_column: str = "wrapped_key",
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decrypt envelope tokens: unwrap each distinct data key with the private key, then decrypt.

    Distinct wrapped keys are few (one per protecting run), so they are
    unwrapped on the driver and joined back as a small key frame.
    """
    wrapped_keys = df.select(wrapped_column).where(F.col(quote(wrapped_column)).isNotNull()).distinct().toLocalIterator()
    rows = [(w, bytearray(unwrap_key(spark, private_key_der, base64.b64decode(w)))) for (w,) in wrapped_keys]
    keys = spark.createDataFrame(rows, f"{KEY_ALIAS} string, {KEY} binary")
    return decrypt_columns(df, columns, keys, F.col(wrapped_column), types)

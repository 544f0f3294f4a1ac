"""Stable pseudonyms: keyed hashes that keep records joinable and hide the values.

A pseudonym is the HMAC-SHA256 of a value under a secret key, computed by
Spark's own hash functions.  Equal values get equal pseudonyms under one key;
without the key nobody can test guesses, which an unkeyed hash of nine digits
would allow within minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.protect import KEY, KEY_ALIAS

# HMAC hashes blocks of this many bytes, after the key combined with one of two bytes.
BLOCK = 64
INNER, OUTER = 0x36, 0x5C


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _padded(key: Column, byte: int) -> Column:
    """The key filled up to one block, each byte combined with ``byte``."""
    digits = F.rpad(F.hex(F.when(F.octet_length(key) > BLOCK, _sha256(key)).otherwise(key)), 2 * BLOCK, "0")
    combined = F.transform(
        F.sequence(F.lit(1), F.lit(2 * BLOCK - 1), F.lit(2)),
        lambda i: F.lpad(F.hex(F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("bigint").bitwiseXOR(F.lit(byte))), 2, "0"),
    )
    return F.unhex(F.array_join(combined, ""))


class Pseudonyms:
    """Pseudonyms under the key of ``alias`` in a key frame (see :mod:`tessera.operators.protect`).

    The key reaches the tasks as the result of a scalar subquery, never as
    plan text.  A missing key fails the job.
    """

    def __init__(self, keys: DataFrame, alias: str) -> None:
        found = keys.where(F.col(KEY_ALIAS) == alias)
        if found.where(F.col(KEY).isNotNull()).count() != 1:
            raise ValueError(f"there must be exactly one usable key {alias}")
        self._inner, self._outer = (found.select(_padded(F.col(KEY), byte)).scalar() for byte in (INNER, OUTER))

    def of(self, value: Column, kind: str) -> Column:
        """Hexadecimal pseudonym of ``kind:value``; NULL stays NULL.  Equal texts of two kinds differ."""
        message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
        return F.lower(F.sha2(F.concat(self._outer, _sha256(F.concat(self._inner, message))), 256))

"""Pseudonyms: keyed hashes that replace identifying text."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, functions as F

HASH_BLOCK = 64  # bytes


def pseudonym(value: Column, kind: str, secret: str) -> Column:
    """HMAC-SHA256 of the kind and the exact text, in hex; null stays null.

    Equal texts of one kind have equal pseudonyms in every table. Without the
    secret nobody can test guesses, so short numbers are safe too.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)

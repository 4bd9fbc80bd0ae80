"""Stable hash buckets for seeded, partition-independent splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_rank_key(id_col, salt: str | int = 42) -> Column:
    """The first 8 hex digits of MD5('<salt>:' + id) read as an unsigned 32-bit integer.

    It depends only on the id, so splits, folds and samples built on it do not change
    with partitioning, row order or repeated rows.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(id_col, salt: str | int = 42, modulus: int = 100) -> Column:
    """``hash_rank_key`` modulo ``modulus`` as an int bucket 0..modulus-1."""
    return (hash_rank_key(id_col, salt) % F.lit(modulus)).cast("int")

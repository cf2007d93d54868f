"""Portable keyed hashing.

``h(salt, key)`` is the first 32 bits of the MD5 of ``salt:key`` read as an
unsigned number and ``u = h / 2**32``.  Both are pure functions of the key, so
samples, splits and probes do not depend on partitioning, row order or reruns,
and any SQL engine with ``md5`` computes the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(salt: str, key: Column) -> Column:
    """Unsigned 32-bit hash of ``salt + ':' + key`` (key as decimal text)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(salt: str, key: Column) -> Column:
    """A uniform number in [0, 1) derived from the key: ``keyed_hash / 2**32``."""
    return keyed_hash(salt, key) / F.lit(4294967296.0)

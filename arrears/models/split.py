"""Seeded, partition-independent holdout split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the key and the seed.

    The first 32 bits of ``md5('<seed>:<key>')``, scaled; the same in any row
    order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def holdout_set(key: str = "userid", fraction: float = 0.05, seed: int = 0) -> Column:
    """'validation' for about ``fraction`` of the keys, else 'train'."""
    return F.when(unit_hash(key, seed) < F.lit(float(fraction)), F.lit("validation")).otherwise(F.lit("train"))

"""Merges of per-user sources and joins of event rows to per-user rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; columns missing from a frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_by_key(frames: list[DataFrame], key: str, aggs: list[Column]) -> DataFrame:
    """Reduce-side multi-way merge: one row per key over all frames.

    The frames are tagged-unioned and reduced by a single ``groupBy``, so the
    merge costs one exchange however many sources there are (chained full outer
    joins would shuffle again at every step), and the map-side partial
    aggregate collapses a key's rows before the shuffle.
    """
    return union_all(frames).groupBy(key).agg(*aggs)


def join_outer(frames: list[DataFrame], key: str) -> DataFrame:
    """Chained full outer equi-joins on ``key``; duplicate keys multiply rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, "full")
    return out


def distinct_labels(overdue: DataFrame, key: str = "userid") -> DataFrame:
    """Distinct (userid, label) pairs; repeated label rows count once."""
    return overdue.select(key, "label").distinct()


def label_per_user(overdue: DataFrame, key: str = "userid") -> DataFrame:
    """One label per user: the larger one if a user had two."""
    return overdue.groupBy(key).agg(F.max("label").alias("label"))


def attach_labels(features: DataFrame, overdue: DataFrame, key: str = "userid") -> DataFrame:
    """Pair feature rows with labels by key, never by row position."""
    return features.join(distinct_labels(overdue, key), key, "inner")


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """(key, _n): keys holding at least ``min_rows`` rows; at most ``rows / min_rows`` of them."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = 2_000_000,
) -> DataFrame:
    """Join event rows to a table with one row per key, splitting hot keys.

    A key of ``big`` with ``n >= hot_rows`` rows is spread over
    ``ceil(n / hot_rows)`` salts by a hash of the whole row (deterministic, so
    a retried task sends its rows to the same place), and its ``small`` row is
    copied once per salt; no salt then holds more than about ``hot_rows`` rows
    of one key.  Other keys join as usual.  The hot-key table has at most
    ``rows(big) / hot_rows`` rows and is broadcast; the copies it causes number
    at most that plus the hot-key count.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(
        hot_keys(big, key, hot_rows).select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    b = big.join(hot, key, "left").withColumn(
        "_salt", F.coalesce(F.pmod(row_hash, F.col("_salts")), F.lit(0)).cast("int")
    ).drop("_salts")
    s = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_salts")
    return b.join(s, [key, "_salt"], how).drop("_salt")

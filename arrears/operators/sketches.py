"""Bounded-memory frequency sketches.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
partition (Misra and Gries, "Finding repeated elements", 1982): every Arrow
batch is counted, merged into the summary, and when more than ``k`` keys are
held the (k+1)-th largest count is subtracted from all and non-positive
counters are dropped.  Summaries are mergeable: summing them per key
(one small ``groupBy`` over at most partitions x k rows) undercounts every key
by at most ``rows / (k + 1)``, and every key with more rows than that keeps a
positive estimate.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarise(key: str, k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            vc = pdf[key].value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({key: counts.index.astype("int64"), "est": counts.to_numpy(dtype="int64")})

    return run


def heavy_hitters(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """(key, est): keys of a bounded-memory pass with their under-estimated row counts."""
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("est", T.LongType())])
    parts = df.select(F.col(key).cast("bigint").alias(key)).where(F.col(key).isNotNull()).mapInPandas(
        _summarise(key, k), schema
    )
    return parts.groupBy(key).agg(F.sum("est").cast("bigint").alias("est"))

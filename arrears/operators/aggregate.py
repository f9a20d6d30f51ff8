"""Per-key aggregation operators.

Each operator is a single ``groupBy`` whose aggregates Spark splits into a
partial (map-side) and a final step, so a key holding a large share of the rows
is combined inside every map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _zero_like(dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.lit(0.0)
    if isinstance(dtype, T.LongType):
        return F.lit(0).cast("bigint")
    return F.lit(0)


def long_sum(col: str, empty_zero: bool = True) -> Column:
    """64-bit sum of a column, nulls skipped; 0 (or NULL) when all are null."""
    s = F.sum(F.col(col).cast("bigint"))
    return F.coalesce(s, F.lit(0).cast("bigint")) if empty_zero else s


def floored_max(col: str, dtype: T.DataType) -> Column:
    """The larger of 0 and the column maximum; 0 when all values are null."""
    return F.greatest(F.max(col), _zero_like(dtype))


def latest_positive(col: str) -> Column:
    """Largest value above 0, NULL if there is none."""
    return F.max(F.when(F.col(col) > 0, F.col(col)))


def sum_by_key(df: DataFrame, key: str | list[str], cols: list[str], count_col: str | None = None) -> DataFrame:
    """Per-key 64-bit sums of ``cols`` (0 when all null), optionally with the row count."""
    keys = [key] if isinstance(key, str) else key
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [long_sum(c).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def max_by_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per-key maximum of every column separately; values may come from different rows."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


def floored_max_by_key(df: DataFrame, key: str, cols: list[str], time_col: str | None = None) -> DataFrame:
    """Per-key maxima floored at 0, and the latest positive value of ``time_col``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in cols:
        if c == time_col:
            aggs.append(latest_positive(c).alias(c))
        else:
            aggs.append(floored_max(c, types[c]).alias(c))
    return df.groupBy(key).agg(*aggs)


def latest_time_by_key(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per-key largest strictly positive time, NULL when none is known."""
    return df.groupBy(key).agg(latest_positive(col).alias(col))


def mean_by_keys(df: DataFrame, keys: list[str], cols: list[str], count_col: str | None = None) -> DataFrame:
    """Mean of each column per key combination, nulls skipped."""
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [F.avg(c).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def pivot_by_type(
    df: DataFrame, key: str, type_col: str, values: list, names: dict[tuple[object, str], str], cols: list[str]
) -> DataFrame:
    """Turn one row per (key, type) into one column per (type, measure).

    ``names`` maps (type value, measure column) to the output column name, so
    the result does not depend on the order Spark gives pivoted columns.
    """
    aggs = []
    for v in values:
        for c in cols:
            aggs.append(F.max(F.when(F.col(type_col) == F.lit(v), F.col(c))).alias(names[(v, c)]))
    return df.groupBy(key).agg(*aggs)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))

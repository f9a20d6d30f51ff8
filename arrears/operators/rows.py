"""Row-level operators: projection, key checks, source routing, positional splits, defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.order import global_rank, text_order_key


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep the listed columns (all if None), then drop the others listed."""
    out = df.select(*keep) if keep else df
    return out.drop(*(drop or []))


def duplicate_keys(df: DataFrame, key: str = "userid") -> DataFrame:
    """Keys that occur in more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def exclude_sources(records: DataFrame, names: list[str], col: str = "source") -> DataFrame:
    """Drop records whose source is one of ``names`` (exact, case-sensitive)."""
    return records.where(~F.col(col).isin(*names))


ROUTES = {"bill": "aggregated", "browse": "aggregated", "user": "passed", "loan": "passed"}


def route(col: str = "source", ignored: list[str] | None = None) -> Column:
    """How the wide-table build treats a source: aggregated, passed, ignored or unknown."""
    ignored = ignored if ignored is not None else ["bank", "usersID", "overdue"]
    out = F.lit("unknown")
    for s, a in ROUTES.items():
        out = F.when(F.col(col) == s, F.lit(a)).otherwise(out)
    return F.when(F.col(col).isin(*ignored), F.lit("ignored")).otherwise(out)


def split_by_position(df: DataFrame, n: int, order_by: str, as_text: bool = False, rows: int | None = None) -> DataFrame:
    """Number rows in key order (distributed rank) and mark the first ``n`` as 'train', the rest 'score'."""
    if as_text:
        keyed = df.withColumn("_text", F.abs(F.col(order_by)).cast("string"))
        ranked = global_rank(keyed, ["_text"], "position", bucket_key=text_order_key(order_by), rows=rows).drop("_text")
    else:
        ranked = global_rank(df, [order_by], "position", rows=rows)
    return ranked.withColumn("part", F.when(F.col("position") <= n, F.lit("train")).otherwise(F.lit("score")))


def fill_defaults(df: DataFrame, cols: list[str], value: float = 0) -> DataFrame:
    """Absent numeric attributes become ``value``; columns not listed (times) stay NULL."""
    return df.fillna(value, subset=cols)


def order_by_key(df: DataFrame, key: str = "userid", as_text: bool = False) -> DataFrame:
    """Sort by the key, numerically or as text (range-partitioned sort)."""
    return df.orderBy(F.col(key).cast("string") if as_text else F.col(key))

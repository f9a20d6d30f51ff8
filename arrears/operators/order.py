"""Ordering operators that stay distributed: global ranks and ordered prefix sums.

An unpartitioned window would put every row in one task.  Instead the value
range is cut into buckets at approximate quantiles (``percentile_approx``), an
exact window runs inside each bucket, and each bucket's offset is the sum of
the buckets before it, taken from a table with one row per bucket.  Buckets are
contiguous value ranges, so the result is exact; only their sizes depend on the
sketch's accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows: int, parts: int = 1, rows_per_bucket: int | None = None) -> int:
    """Bucket count that keeps each bucket of a part near ``rows_per_bucket`` rows."""
    per_part = max(1, rows // max(1, parts))
    target = rows_per_bucket or ROWS_PER_BUCKET
    return int(min(4096, max(1, math.ceil(per_part / target))))


def _with_buckets(df: DataFrame, part_cols: list[str], bucket_key: Column, buckets: int) -> DataFrame:
    """Add ``_bucket``: the number of the part's quantile edges below the row's key."""
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn("_bkey", bucket_key.cast("double"))
    # Without parts, all rows share one edge list: a one-row lookup on a constant key.
    parts = part_cols if part_cols else ["_p"]
    if not part_cols:
        keyed = keyed.withColumn("_p", F.lit(0))
    edges = keyed.groupBy(*parts).agg(
        F.array_distinct(F.percentile_approx("_bkey", probs, 10000)).alias("_edges")
    )
    # One row of at most ``buckets`` edges per part.  Broadcast, both uses below share one table of them.
    out = keyed.join(F.broadcast(edges), parts, "left")
    return out.withColumn(
        "_bucket", F.coalesce(F.size(F.filter("_edges", lambda e: e < F.col("_bkey"))), F.lit(0))
    ).drop("_edges", "_bkey", *([] if part_cols else ["_p"]))


def ordered_prefix_sums(
    df: DataFrame,
    part_cols: list[str],
    order_cols: list[str],
    sum_cols: list[str],
    buckets: int = DEFAULT_BUCKETS,
    bucket_key: Column | None = None,
    inclusive: bool = True,
    suffix: str = "_cum",
) -> DataFrame:
    """Running sums of ``sum_cols`` within each part, in ``order_cols`` order.

    Rows must be unique per (part, order) for the running sum to be a
    function of the order value; pre-aggregate first.  ``bucket_key`` is a
    numeric column non-decreasing in the order (default: the first order
    column).  Adds one ``<col><suffix>`` column per summed column; with
    ``inclusive`` off the current row is excluded.
    """
    key = bucket_key if bucket_key is not None else F.col(order_cols[0])
    b = _with_buckets(df, part_cols, key, buckets)
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    w = Window.partitionBy(*part_cols, "_bucket").orderBy(*order_cols).rowsBetween(*frame)
    inner = b.select(
        "*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_in_{c}") for c in sum_cols]
    )
    if buckets <= 1:
        out = inner
        for c in sum_cols:
            out = out.withColumnRenamed(f"_in_{c}", f"{c}{suffix}")
        return out.drop("_bucket")
    totals = b.groupBy(*part_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part_cols, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    out = inner.join(offsets, part_cols + ["_bucket"], "left")
    return out.select(
        *[c for c in inner.columns if not c.startswith("_in_") and c != "_bucket"],
        *[(F.col(f"_in_{c}") + F.coalesce(F.col(f"_o_{c}"), F.lit(0))).alias(f"{c}{suffix}") for c in sum_cols],
    )


def global_rank(
    df: DataFrame,
    order_cols: list[str],
    rank_col: str = "rank",
    bucket_key: Column | None = None,
    rows: int | None = None,
) -> DataFrame:
    """1-based position of every row in ``order_cols`` order, without one big task.

    Rows should be unique in ``order_cols``; ties get consecutive positions in
    no defined order.  ``rows`` (counted if not given) sets the bucket count.
    """
    if rows is None:
        rows = df.count()
    buckets = buckets_for(rows)
    ranked = ordered_prefix_sums(
        df.withColumn("_one", F.lit(1).cast("bigint")),
        [],
        order_cols,
        ["_one"],
        buckets=buckets,
        bucket_key=bucket_key,
    )
    return ranked.withColumnRenamed("_one_cum", rank_col).drop("_one")


def text_order_key(col: str) -> Column:
    """Numeric key non-decreasing in the text order of a non-negative integer.

    The decimal text is right-padded with '0' to 20 characters and read as a
    number: a prefix pads to a value no larger than its extensions, and at the
    first differing digit the smaller digit gives the smaller value.
    """
    text = F.abs(F.col(col)).cast("string")
    return F.rpad(text, 20, "0").cast("decimal(20,0)").cast("double")


def first_rows(df: DataFrame, order: list[Column], n: int, row_col: str = "row_no") -> DataFrame:
    """The first ``n`` rows in the given order, numbered 1..n (a top-k, merged per task)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(row_col), *df.columns)

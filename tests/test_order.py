"""Distributed ranks and prefix sums equal a single ordered pass."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from arrears.operators import order


def test_bucketed_rank_equals_row_number(spark, monkeypatch):
    monkeypatch.setattr(order, "ROWS_PER_BUCKET", 37)
    df = spark.range(1000).select(((F.col("id") * 7919) % 100003).alias("v"))
    ranked = order.global_rank(df, ["v"], rank_col="r")
    got = sorted((r.v, r.r) for r in ranked.collect())
    assert [r for _, r in got] == list(range(1, 1001))


def test_prefix_sums_per_part_with_buckets(spark):
    df = spark.range(600).select((F.col("id") % 3).alias("p"), F.col("id").alias("v"), (F.col("id") % 5).alias("x"))
    got = order.ordered_prefix_sums(df, ["p"], ["v"], ["x"], buckets=8, inclusive=False)
    w = Window.partitionBy("p").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("x_cum", F.coalesce(F.sum("x").over(w), F.lit(0)))
    assert sorted(map(tuple, got.select("p", "v", "x_cum").collect())) == sorted(map(tuple, exp.select("p", "v", "x_cum").collect()))


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10**18), st.integers(0, 10**18))
def test_text_key_is_monotone_in_text_order(a, b):
    ka = float(int(str(a).ljust(20, "0")))
    kb = float(int(str(b).ljust(20, "0")))
    if str(a) < str(b):
        assert ka <= kb


def test_text_rank(spark):
    df = spark.createDataFrame([(x,) for x in [2, 10, 1, 100, 21, 3]], "userid bigint").withColumn("_t", F.col("userid").cast("string"))
    got = order.global_rank(df, ["_t"], rank_col="r", bucket_key=order.text_order_key("userid"))
    assert [r.userid for r in got.orderBy("r").collect()] == [1, 10, 100, 2, 21, 3]

"""Exact nearest 64-bit codes by multi-index hashing with growing radii.

Codes are cut into four segments of 16 bits, and each segment has its own index.  In
round r a query looks up all segment values that differ from its own in r bits.  A
code that no lookup has met by then differs in more than r bits in every segment,
so in at least 4(r + 1) in all.  Once a query's k-th distance is below that, its
answer is complete and it leaves the search; the others go on to the next radius.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.common import read_table, staged

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_code(vector: Column) -> Column:
    """64 bits that tell which components of a 64-component vector are positive.

    Null for a null vector, one of another length, or one with a null component.
    """
    bits = F.transform(vector, lambda x, i: F.call_function("shiftleft", (x > 0).cast("long"), i))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda total, bit: total.bitwiseOR(bit))
    return F.when(F.size(vector) == 64, code)


def _segments(code: Column) -> Column:
    """The code's segments as an array of (segment, value)."""
    low = (1 << SEGMENT_BITS) - 1
    return F.array(
        *[
            F.struct(
                F.lit(s).alias("segment"),
                F.shiftrightunsigned(code, s * SEGMENT_BITS).bitwiseAND(F.lit(low)).cast("int").alias("value"),
            )
            for s in range(SEGMENTS)
        ]
    )


def _masks(radius: int) -> Column:
    """All segment values with ``radius`` bits set."""
    return F.lit([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]).cast("array<int>")


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int) -> DataFrame:
    """The ``k`` codes with the smallest Hamming distance to each query, exactly: query_id, rank, id, distance.

    Both tables hold (id, code), the queries' ids distinct.  Equal distances
    are ranked by the smaller id.  Rows with a null code take no part, and
    those that repeat both an id and its code count once.  If
    there are fewer than ``k`` codes, all are returned.  Of many equal codes
    only the ``k`` smallest ids can be in an answer, so only they are indexed.
    """
    a, b = codes.columns
    by_id = Window.partitionBy("code").orderBy("id")
    held = codes.select(F.col(a).alias("id"), F.col(b).alias("code")).filter("code IS NOT NULL").distinct()
    held = held.withColumn("copy", F.row_number().over(by_id)).filter(F.col("copy") <= k).drop("copy")
    index = staged(held.select("id", "code", F.inline(_segments(F.col("code")))), "segments")
    wanted = min(k, index.filter("segment = 0").count())
    a, b = queries.columns
    asked = queries.select(F.col(a).alias("query_id"), F.col(b).alias("query_code")).filter("query_code IS NOT NULL")
    asked = staged(asked, "queries")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    found = asked.sparkSession.createDataFrame([], "query_id long, id long, distance int")
    going = asked.withColumn("bound", F.lit(64))
    for radius in range(SEGMENT_BITS + 1):
        lookups = going.select("*", F.inline(_segments(F.col("query_code")))).select(
            "*", F.explode(_masks(radius)).alias("mask")
        )
        lookups = lookups.withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")
        apart = F.bit_count(F.col("l.query_code").bitwiseXOR(F.col("i.code")))
        # Spark can't see how many rows the masks make, and would broadcast them.
        met = lookups.alias("l").join(
            index.hint("merge").alias("i"),
            (F.col("l.segment") == F.col("i.segment"))
            & (F.col("l.value") == F.col("i.value"))
            & (apart <= F.col("l.bound")),
        )
        candidates = found.union(met.select("query_id", "id", apart.alias("distance"))).distinct()
        ranked = candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found = staged(ranked.drop("rank"), "found")
        covered = SEGMENTS * (radius + 1) - 1
        kth = found.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("kth"))
        bound = F.when(F.col("n") >= wanted, F.col("kth")).otherwise(64)
        going = asked.join(kth, "query_id", "left").withColumn("bound", F.coalesce(bound, F.lit(64)))
        going = going.filter(F.col("bound") > covered).drop("n", "kth")
        if not wanted or going.isEmpty():
            break
    return found.select("query_id", F.row_number().over(best).alias("rank"), "id", "distance")


def nearest_sign_codes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The 10 embeddings whose sign codes are nearest to each one's with an id divisible by 50, without its own."""
    table = read_table(spark, folder, "embeddings").select("vec_id", sign_code(F.col("embedding")).alias("code"))
    # One more than wanted, as the query's own row may be among them.
    found = nearest_codes(table.filter("vec_id % 50 = 0"), table, k + 1).filter("query_id != id")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("rank")))
    return ranked.filter(F.col("rank") <= k).withColumnRenamed("id", "vec_id")

"""Batch upserts: keep a per-user bill and browse summary current batch by batch.

The table stores mergeable partial aggregates (largest positive bill time,
largest credit limit, browse row count, browse sum).  Applying a batch:

1. finish a batch that an earlier run staged but did not put into the table;
2. combine each touched user's stored row with the batch's partials and write
   the merged rows to ``_staged/batch=<id>``; record the batch as staged, with
   the next number;
3. upsert the staged rows into the table under that number (only they are
   written); record the batch as done.

The staged rows are full per-user states, and no other batch comes between
their staging and their upsert.  So repeating the last step after a failure
gives the same table, and a batch recorded as done is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import schemas as S
from arrears.operators import aggregate as A
from arrears.operators.join import merge_by_key
from arrears.session import run_path
from arrears.sources.tables import load_tables
from arrears.streaming.keyed_table import path_exists, read_keyed, upsert

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField(S.KEY, T.LongType()),
        T.StructField("tm_encode_3", T.LongType()),
        T.StructField("credit_max", T.DoubleType()),
        T.StructField("browse_rows", T.LongType()),
        T.StructField("browse_data", T.LongType()),
    ]
)


def batch_partials(bill: DataFrame, browse: DataFrame) -> DataFrame:
    frames = [
        bill.select(S.KEY, "tm_encode_3", F.col("credit_limit").alias("credit_max")),
        browse.select(S.KEY, "browse_data", F.lit(1).alias("_b")),
    ]
    return merge_by_key(
        frames,
        S.KEY,
        [
            A.latest_positive("tm_encode_3").alias("tm_encode_3"),
            F.max("credit_max").alias("credit_max"),
            F.count("_b").alias("browse_rows"),
            A.long_sum("browse_data").alias("browse_data"),
        ],
    )


def _ledger(path: str) -> str:
    return f"{path}/_applied"


LEDGER = "batch_id string, number bigint, done boolean"


def _ledger_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row for each batch: its number, and whether it is in the table."""
    if not path_exists(spark, _ledger(path)):
        return spark.createDataFrame([], LEDGER)
    rows = spark.read.schema(LEDGER).parquet(_ledger(path))
    return rows.groupBy("batch_id").agg(F.max("number").alias("number"), F.max("done").alias("done"))


def _record(spark: SparkSession, path: str, batch_id: str, number: int, done: bool) -> None:
    spark.createDataFrame([(batch_id, number, done)], LEDGER).write.mode("append").parquet(_ledger(path))


def _staged_path(path: str, batch_id: str) -> str:
    return f"{path}/_staged/batch={batch_id}"


def stage_batch(spark: SparkSession, path: str, batch_id: str, number: int, bill: DataFrame, browse: DataFrame) -> None:
    """Write the states that the batch's users will have."""
    part = batch_partials(bill, browse)
    old = read_keyed(spark, f"{path}/table", PARTIAL_SCHEMA).join(part.select(S.KEY), S.KEY, "left_semi")
    merged = old.unionByName(part).groupBy(S.KEY).agg(
        F.max("tm_encode_3").alias("tm_encode_3"),
        F.max("credit_max").alias("credit_max"),
        F.sum("browse_rows").cast("bigint").alias("browse_rows"),
        F.sum("browse_data").cast("bigint").alias("browse_data"),
    )
    merged.write.mode("overwrite").parquet(_staged_path(path, batch_id))
    _record(spark, path, batch_id, number, False)


def finish_batch(spark: SparkSession, path: str, batch_id: str, number: int) -> None:
    """Put a staged batch into the table."""
    upsert(spark.read.schema(PARTIAL_SCHEMA).parquet(_staged_path(path, batch_id)), f"{path}/table", number)
    _record(spark, path, batch_id, number, True)


def apply_batch(spark: SparkSession, path: str, batch_id: str, bill: DataFrame, browse: DataFrame) -> bool:
    """Merge one batch into the summary table at ``path``; False if it was applied before."""
    ledger = _ledger_rows(spark, path)
    left = ledger.filter("NOT done").first()  # there is never more than one
    if left:
        finish_batch(spark, path, left["batch_id"], left["number"])
    if not ledger.filter(F.col("batch_id") == batch_id).isEmpty():
        return bool(left) and left["batch_id"] == batch_id
    number = (ledger.agg(F.max("number")).first()[0] or 0) + 1
    stage_batch(spark, path, batch_id, number, bill, browse)
    finish_batch(spark, path, batch_id, number)
    return True


def current_summaries(spark: SparkSession, path: str) -> DataFrame:
    t = read_keyed(spark, f"{path}/table", PARTIAL_SCHEMA)
    return t.select(
        S.KEY,
        "tm_encode_3",
        F.greatest(F.col("credit_max"), F.lit(0.0)).alias("credit_limit"),
        "browse_rows",
        "browse_data",
    )


def upsert_user_summaries_of(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    bill, browse = tables["bill_detail"], tables["browse_history"]
    for split in ("train", "test"):
        apply_batch(
            spark, path, split, bill.where(F.col(S.SPLIT) == split), browse.where(F.col(S.SPLIT) == split)
        )
    return current_summaries(spark, path)


def upsert_user_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows, then test rows, merged batch by batch into a keyed summary table."""
    tables = load_tables(spark, folder, ["bill_detail", "browse_history"])
    return upsert_user_summaries_of(spark, tables, run_path(spark, "summaries"))

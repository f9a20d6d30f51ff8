"""A Parquet table keyed by userid that accepts upserts.

Every batch of updates goes to a folder of its own, ``batch=<number>``, and
the row of the highest batch is a user's current one.  So a batch writes only
its own rows, and one that stops half-way harms no other: run again, it
replaces its own folder.  Now and then the current rows are gathered into
``upto=<number>``, which stands in for all batches up to that number once it is
complete; the older folders are left as they are and no longer read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batches after which the current rows are gathered.
GATHER_AFTER = 32


def _files(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _files(spark, path)
    return fs.exists(jpath)


def _current(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The newest complete gathering, and the batches after it."""
    if not path_exists(spark, path):
        return None, []
    fs, jpath = _files(spark, path)
    names = [re.fullmatch(r"(upto|batch)=(\d+)", f.getPath().getName()) for f in fs.listStatus(jpath)]
    found = [(m[1], int(m[2])) for m in names if m]
    complete = [n for kind, n in found if kind == "upto" and path_exists(spark, f"{path}/upto={n}/_SUCCESS")]
    base = max(complete, default=None)
    return base, sorted(n for kind, n in found if kind == "batch" and (base is None or n > base))


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, key: str = "userid") -> DataFrame:
    """The current row of every user; empty if the table does not exist yet."""
    base, batches = _current(spark, path)
    folders = [f"{path}/upto={base}"] * (base is not None) + [f"{path}/batch={n}" for n in batches]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    rows = spark.read.schema(stored).parquet(*folders)
    if not batches:
        return rows.drop("_batch")
    newest = F.max_by(F.struct(*schema.fieldNames()), "_batch").alias("row")
    return rows.groupBy(F.col(key).alias("_key")).agg(newest).select("row.*")


def upsert(updates: DataFrame, path: str, batch: int) -> None:
    """Store the rows of batch number ``batch``, one complete row per user.

    Numbers must rise from batch to batch; a batch that is run again keeps its own.
    """
    spark = updates.sparkSession
    updates.withColumn("_batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{path}/batch={batch}")
    if len(_current(spark, path)[1]) > GATHER_AFTER:
        rows = read_keyed(spark, path, updates.schema)
        rows.withColumn("_batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{path}/upto={batch}")

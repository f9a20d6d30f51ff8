"""Streaming versions of the per-user summaries and the wide table.

Each job is a Structured Streaming query: rows arrive as files, a stateful
``groupBy(userid)`` keeps every user's running aggregates in the state store,
and each micro-batch's changed users are upserted into a keyed table through
``foreachBatch``.  Progress and state live in the checkpoint location, so a
stopped query restarts where it stopped, and a replayed micro-batch rewrites
the same full rows (no row is counted twice or lost).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import schemas as S
from arrears.operators import aggregate as A
from arrears.plans.features import finish_wide, wide_aggregates
from arrears.plans.summaries import bill_floored_max_of
from arrears.plans.wide import typed_records
from arrears.session import run_path
from arrears.sources import raw
from arrears.streaming.keyed_table import read_keyed, upsert


def stream_source_path(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can be streamed too."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(path))


def run_upsert_stream(
    agg: DataFrame,
    table: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Run a streaming aggregation to completion of the available input, upserting by userid."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(finish(batch), table, batch_id)

    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---------------------------------------------------------------- browse sums


BROWSE_SUMS_SCHEMA = T.StructType(
    [
        T.StructField(S.KEY, T.LongType()),
        T.StructField("browse_rows", T.LongType()),
        T.StructField("browse_data", T.LongType()),
        T.StructField("browse_tag", T.LongType()),
    ]
)


def browse_sums_stream(rows: DataFrame) -> DataFrame:
    return rows.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("browse_rows"),
        A.long_sum("browse_data").alias("browse_data"),
        A.long_sum("browse_tag").alias("browse_tag"),
    )


def run_browse_sums(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    rows = read_stream(spark, source, S.table_schema("browse_history"), files_per_batch)
    run_upsert_stream(browse_sums_stream(rows), table, checkpoint)
    return read_keyed(spark, table, BROWSE_SUMS_SCHEMA)


# ---------------------------------------------------------------- bill summaries


BILL_SCHEMA = S.struct([S.KEY] + S.BILL_COLUMNS)


def run_bill_summaries(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    rows = read_stream(spark, source, S.table_schema("bill_detail"), files_per_batch)
    run_upsert_stream(bill_floored_max_of(rows), table, checkpoint)
    return read_keyed(spark, table, BILL_SCHEMA)


# ---------------------------------------------------------------- labels joined to browse sums


LABEL_JOIN_SCHEMA = T.StructType(
    [
        T.StructField(S.KEY, T.LongType()),
        T.StructField("labels", T.ArrayType(T.IntegerType())),
        T.StructField("browse_rows", T.LongType()),
        T.StructField("browse_data", T.LongType()),
    ]
)


def run_label_join(
    spark: SparkSession, overdue: str, browse: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Labels and browse rows as one tagged stream, reduced per user in the state store.

    Whichever arrives first, the user's state gathers both; the result lists
    each (userid, label) once the user has browse rows.
    """
    labels = read_stream(spark, overdue, S.table_schema("overdue"), files_per_batch).select(
        S.KEY, F.col("label"), F.lit(None).cast("int").alias("browse_data"), F.lit(0).alias("_browse")
    )
    browse_rows = read_stream(spark, browse, S.table_schema("browse_history"), files_per_batch).select(
        S.KEY, F.lit(None).cast("int").alias("label"), "browse_data", F.lit(1).alias("_browse")
    )
    agg = labels.unionByName(browse_rows).groupBy(S.KEY).agg(
        F.collect_set("label").alias("labels"),
        F.sum("_browse").cast("bigint").alias("browse_rows"),
        A.long_sum("browse_data").alias("browse_data"),
    )
    run_upsert_stream(agg, table, checkpoint)
    t = read_keyed(spark, table, LABEL_JOIN_SCHEMA)
    return t.where(F.col("browse_rows") > 0).select(
        S.KEY, F.explode("labels").alias("label"), "browse_rows", "browse_data"
    )


# ---------------------------------------------------------------- wide table from raw lines


def run_wide_from_raw(
    spark: SparkSession, lines_path: str, table: str, quarantine: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Raw lines as a stream: rejects appended to a quarantine, the wide table upserted.

    Two queries share the source: the quarantine is a Parquet file sink
    (exactly-once through its own checkpoint), the wide table a stateful merge.
    """
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    )
    lines = read_stream(spark, lines_path, schema, files_per_batch)
    checked = raw.checked_records(raw.split_records(lines))
    rq = (
        raw.rejects(checked)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    agg = typed_records(checked).groupBy(S.KEY).agg(*wide_aggregates())
    run_upsert_stream(agg, table, f"{checkpoint}/wide", finish=finish_wide)
    rq.awaitTermination()
    return read_keyed(spark, table, S.WIDE_SCHEMA)


# ---------------------------------------------------------------- jobs


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_browse_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Browse sums maintained by a streaming query and upserted by userid."""
    run = run_path(spark, "stream-browse")
    return run_browse_sums(spark, _table(folder, "browse_history"), f"{run}/table", f"{run}/checkpoint")


def stream_bill_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The floored bill summary maintained by a streaming query."""
    run = run_path(spark, "stream-bill")
    return run_bill_summaries(spark, _table(folder, "bill_detail"), f"{run}/table", f"{run}/checkpoint")


def stream_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Labels attached to streaming browse sums, whichever arrives first."""
    run = run_path(spark, "stream-labels")
    return run_label_join(spark, _table(folder, "overdue"), _table(folder, "browse_history"), f"{run}/table", f"{run}/checkpoint")


def stream_wide_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table built incrementally from streaming raw lines, rejects quarantined."""
    run = run_path(spark, "stream-wide")
    return run_wide_from_raw(
        spark, _table(folder, "raw_records"), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"
    )

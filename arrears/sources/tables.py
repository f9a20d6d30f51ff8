"""Typed input tables: declared-schema readers for Parquet and headerless CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import schemas

TYPED_TABLES = ["user_info", "bill_detail", "browse_history", "bank_detail", "loan_time", "overdue"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL so that max, sum and counts skip it."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one typed table stored as Parquet, with its declared schema."""
    df = spark.read.schema(schemas.table_schema(name)).parquet(path)
    return nan_to_null(df)


def load_tables(spark: SparkSession, folder: str, names: Iterable[str] = TYPED_TABLES) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.parquet`` for each named typed table."""
    folder = folder.rstrip("/")
    return {n: read_table(spark, f"{folder}/{n}.parquet", n) for n in names}


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text lines already gathered as (file_name, line_no, line)."""
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType(), True),
            T.StructField("line_no", T.LongType(), True),
            T.StructField("line", T.StringType(), True),
        ]
    )
    return spark.read.schema(schema).parquet(path)


def read_csv_table(
    spark: SparkSession,
    paths: str | list[str],
    name: str,
    split: str | None = None,
    check_fields: bool = True,
) -> DataFrame:
    """Read headerless comma-separated files of one table with its declared schema.

    A value that does not parse as its column type fails the job.  Spark's CSV
    reader may not notice surplus fields when columns are pruned, so the field
    count of every line is checked in a separate pass unless ``check_fields``
    is off.  ``split`` tags the rows with the file split they come from.
    """
    schema = schemas.table_schema(name, with_split=False)
    reader = spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST")
    df = reader.csv(paths)
    if check_fields:
        lines = spark.read.text(paths)
        width = len(schema.fields)
        bad = (
            lines.where(F.trim("value") != "")
            .where(F.size(F.split("value", ",", -1)) != width)
            .limit(1)
            .collect()
        )
        if bad:
            raise ValueError(f"{name}: a line has not {width} fields: {bad[0]['value'][:200]!r}")
    df = nan_to_null(df)
    if name in schemas.SPLIT_TABLES:
        df = df.withColumn(schemas.SPLIT, F.lit(split).cast("string"))
    return df


def union_splits(*frames: DataFrame) -> DataFrame:
    """Concatenate the train and test parts of a table, keeping repeated rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

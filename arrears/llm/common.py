"""What the corpus operators share: reading and staging tables, spare column names and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.session import run_path

ROWS_PER_BLOCK = 100_000

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    This cuts the lineage, and the files outlive any executor.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fraction(*key: Column) -> Column:
    """A number in (0, 1), the same for the same key in every run."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(float(2**53))


def blocks_for(rows: int) -> int:
    """Number of blocks that cuts a table of ``rows`` rows into pieces one task handles easily."""
    return 32 + rows // ROWS_PER_BLOCK


def running_totals(
    df: DataFrame, part: str, block: str, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its part.

    The order is by block, then by ``order``.  Each window covers one block of
    one part, and a table with one row per block carries the sums across
    blocks, so a part that holds most rows is spread over many tasks.
    ``part`` and ``block`` must not be null.
    """
    rows_before = Window.partitionBy(part, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy(part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offset = unused(df, "_offset")
    offsets = (
        df.groupBy(part, block)
        .agg(F.sum(value).alias(offset))
        .withColumn(offset, F.coalesce(F.sum(offset).over(blocks_before), F.lit(0)))
    )
    inside = df.withColumn(name, F.coalesce(F.sum(value).over(rows_before), F.lit(0)))
    joined = inside.join(offsets, [part, block]).withColumn(name, F.col(name) + F.col(offset))
    return joined.select(inside.columns)

"""The mixed raw-record directory: text lines to tagged, checked, typed records.

A line holds zero or more white-space separated records ``userid,f1,f2,...``;
the file name up to its first '_' names the source.  Splitting, checking and
parsing are column expressions (regular expressions and ``try_cast``), so the
whole path stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import schemas as S
from arrears.operators.rows import route

# Record separators: space, tab, carriage return, form feed, newline.
RECORD = r"[^ \t\r\f\n]+"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

def scan_sources(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as (file_name, line_no, line).

    Line numbers are recovered without a single-task pass: every file split
    is numbered locally from ``monotonically_increasing_id`` (consecutive
    within a partition) and shifted by the line counts of the file's earlier
    splits, a table with one row per split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name", "_start", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    out = lines.join(blocks, ["file_name", "_start"])
    return out.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def split_records(lines: DataFrame) -> DataFrame:
    """One row per record: file, line, 1-based position, source, key text, payload."""
    rec = lines.select(
        "file_name",
        "line_no",
        F.posexplode(F.regexp_extract_all(F.col("line"), F.lit(RECORD), 0)).alias("_pos", "record"),
    )
    comma = F.instr(F.col("record"), ",")
    return rec.select(
        "file_name",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("rec_no"),
        F.substring_index(F.col("file_name"), "_", 1).alias("source"),
        F.substring_index(F.col("record"), ",", 1).alias("userid_text"),
        F.when(comma > 0, F.expr("substring(record, instr(record, ',') + 1)")).alias("payload"),
        "record",
    )


def source_columns(source: str) -> list[str]:
    return S.TABLE_COLUMNS[S.RAW_SOURCES[source]]


def _fields() -> Column:
    return F.split(F.col("payload"), ",", -1)


def _field_count() -> Column:
    return F.when(F.col("payload").isNull(), F.lit(0)).otherwise(F.size(_fields()))


def _valid(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return field.rlike(DECIMAL)
    return field.rlike(INTEGER) & field.try_cast(dtype.simpleString()).isNotNull()


def _bad_number(source: str) -> Column:
    cols = source_columns(source)
    conds = []
    for i, c in enumerate(cols):
        f = _fields().getItem(i)
        conds.append((f != F.lit("")) & ~_valid(f, S.spark_type(c)))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def key_ok() -> Column:
    t = F.col("userid_text")
    return t.rlike(INTEGER) & t.try_cast("bigint").isNotNull()


def reject_reason() -> Column:
    """Why a record is malformed, or NULL if it is accepted (or never checked)."""
    src = F.col("source")
    reason = F.when(src.isin(*S.IGNORED_SOURCES), F.lit(None).cast("string")).when(~key_ok(), F.lit("bad_key"))
    for s, table in S.RAW_SOURCES.items():
        reason = reason.when((src == s) & (_field_count() != len(S.TABLE_COLUMNS[table])), F.lit("field_count"))
    for s in S.RAW_SOURCES:
        reason = reason.when((src == s) & _bad_number(s), F.lit("bad_number"))
    return reason


def checked_records(records: DataFrame) -> DataFrame:
    """Records with their ``reason`` column (NULL for accepted or unchecked ones)."""
    return records.withColumn("reason", reject_reason())


def rejects(checked: DataFrame) -> DataFrame:
    """The quarantine: every malformed record with its reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "rec_no", "source", "record", "reason"
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted records of every source the wide-table build uses."""
    return checked.where(F.col("reason").isNull() & ~F.col("source").isin(*S.IGNORED_SOURCES))


def typed_columns(source: str) -> dict[str, Column]:
    """The columns of one source's records with their declared types; an empty field is NULL."""
    return {
        c: F.nullif(_fields().getItem(i), F.lit("")).try_cast(S.spark_type(c).simpleString())
        for i, c in enumerate(source_columns(source))
    }


def parse_source(checked: DataFrame, source: str) -> DataFrame:
    """Typed rows of one source's accepted records with the place they come from."""
    typed = [column.alias(name) for name, column in typed_columns(source).items()]
    key = F.col("userid_text").cast("bigint").alias(S.KEY)
    return accepted(checked).where(F.col("source") == source).select("file_name", "line_no", "rec_no", key, *typed)


def source_counts(checked: DataFrame) -> DataFrame:
    """Records, rejects and distinct accepted users per source, with its routing."""
    action = route("source", S.IGNORED_SOURCES)
    counted_key = F.when(
        F.col("reason").isNull() & key_ok(), F.col("userid_text").try_cast("bigint")
    )
    per_user = checked.select("source", F.col("reason").isNotNull().alias("_rej"), counted_key.alias("_uid"))
    g = per_user.groupBy("source", "_uid").agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_rej"), 1)).alias("_r"))
    out = g.groupBy("source").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.sum("_r").cast("bigint").alias("rejected"),
        F.count("_uid").alias("users"),
    )
    return out.select("source", action.alias("action"), "records", "rejected", "users")

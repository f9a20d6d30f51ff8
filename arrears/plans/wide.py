"""The wide-table job: mixed raw text lines to one 23-column row per user.

Steps, as the original two chained jobs: split lines into records and tag
their source; quarantine malformed records; reduce bill and browse records to
per-user summaries and pass profile and loan records through; stage those
summaries as a table; merge them into one zero-filled row per user; write
headerless CSV.  Every output is written in overwrite mode, so a rerun after a
stop replaces it without duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.plans.features import finish_wide, wide_aggregates
from arrears.session import run_path
from arrears.sources import raw, sinks
from arrears.sources.tables import read_raw_table


def typed_records(checked: DataFrame) -> DataFrame:
    """Accepted records of all sources, typed in one projection, so that the text is read once.

    A record fills the columns of its own source and leaves the others NULL.
    Sources without columns in the wide table count as ``other``: they only name users.
    """
    source = F.col("source")

    def columns(name: str, wanted: list[str]) -> list[Column]:
        typed = raw.typed_columns(name)
        return [F.when(source == name, typed[c]).alias(c) for c in wanted]

    codes = raw.typed_columns("user")
    profile = F.struct(*[F.coalesce(codes[c], F.lit(0)).alias(c) for c in S.PROFILE_CODES])
    return raw.accepted(checked).select(
        F.col("userid_text").cast("bigint").alias(S.KEY),
        F.when(source.isin(*S.RAW_SOURCES), source).otherwise("other").alias("source"),
        *columns("bill", S.BILL_COLUMNS),
        *columns("browse", ["browse_data", "browse_tag"]),
        F.when(source == "user", profile).alias("_profile"),
        *columns("loan", S.LOAN_COLUMNS),
    )


def wide_from_records(checked: DataFrame) -> DataFrame:
    """One merge of all accepted records (one exchange, combined map-side)."""
    return finish_wide(typed_records(checked).groupBy(S.KEY).agg(*wide_aggregates()))


def summaries_by_source(checked: DataFrame) -> DataFrame:
    """One row per user and source: bill and browse records reduced, the greatest profile and loan time kept.

    Columns of other sources hold what a user without records there gets.
    """
    return typed_records(checked).groupBy(S.KEY, "source").agg(*wide_aggregates())


def merge_summaries(staged: DataFrame) -> DataFrame:
    """Merge staged per-source summaries into the wide table (one row per user)."""
    return finish_wide(staged.groupBy(S.KEY).agg(*wide_aggregates()))


def run_wide_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Run the whole job into ``output``; return the written wide table read back.

    Writes ``output/quarantine`` (rejected records with file, line and reason),
    ``output/buf`` (staged summaries, partitioned by source) and
    ``output/result`` (headerless 23-field CSV).
    """
    checked = raw.checked_records(raw.split_records(lines))
    raw.rejects(checked).write.mode("overwrite").parquet(f"{output}/quarantine")
    staged = sinks.stage_summaries(summaries_by_source(checked), f"{output}/buf")
    sinks.write_wide(merge_summaries(staged), f"{output}/result")
    return sinks.read_wide(spark, f"{output}/result")


def build_wide(spark: SparkSession, input_path: str, output: str, text_files: bool = False) -> DataFrame:
    """Folder-to-folder entry: raw lines (a text directory or a line table) to the wide CSV."""
    lines = raw.scan_sources(spark, input_path) if text_files else read_raw_table(spark, input_path)
    return run_wide_job(spark, lines, output)


# ---------------------------------------------------------------- jobs


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return raw.checked_records(raw.split_records(read_raw_table(spark, f"{folder.rstrip('/')}/raw_records.parquet")))


def build_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table built from the raw lines, written to a fresh run folder and read back."""
    return build_wide(spark, f"{folder.rstrip('/')}/raw_records.parquet", run_path(spark, "wide"))


def split_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines split into tagged records (nothing parsed or dropped)."""
    lines = read_raw_table(spark, f"{folder.rstrip('/')}/raw_records.parquet")
    return raw.split_records(lines).drop("record")


def raw_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed raw record with its reason."""
    return raw.rejects(_checked(spark, folder))


def source_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, rejects and users per raw source, with how the wide build routes it."""
    return raw.source_counts(_checked(spark, folder))


def parse_raw_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted raw bill records as typed bill rows."""
    return raw.parse_source(_checked(spark, folder), "bill")


def parse_raw_browse(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted raw browse records as typed browse rows."""
    return raw.parse_source(_checked(spark, folder), "browse")


def parse_raw_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted raw user records as typed profile rows."""
    return raw.parse_source(_checked(spark, folder), "user")


def parse_raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted raw loan records as typed loan-time rows."""
    return raw.parse_source(_checked(spark, folder), "loan")

"""Physical plans: pruned scans, one exchange for the multi-source merge, no Python in the hot path."""

from arrears.plans import features as P
from arrears.plans import summaries, wide
from arrears.sources import raw
from arrears.sources.tables import load_tables, read_raw_table

from .conftest import data_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = summaries.browse_sums(spark, data_path("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<userid:bigint,browse_data:int,browse_tag:int>" in text


def test_filter_reaches_the_scan(spark):
    t = load_tables(spark, data_path("sf0.001"), ["bank_detail"])
    df = summaries.bank_means_of(t["bank_detail"])
    text = plan(df)
    assert "PushedFilters: [IsNotNull(trade_type)]" in text


def test_wide_merge_has_one_exchange(spark):
    t = load_tables(spark, data_path("sf0.001"), P.FEATURE_SOURCES)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = P.merge_sources_wide(t)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raw_text_is_read_and_shuffled_once_for_the_summaries(spark):
    lines = read_raw_table(spark, f"{data_path('sf0.001')}/raw_records.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(wide.summaries_by_source(raw.checked_records(raw.split_records(lines))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan") == 1
    assert text.count("Exchange") == 1

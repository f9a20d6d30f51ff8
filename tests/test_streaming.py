"""Streaming jobs equal their batch versions whatever the batch boundaries, and survive restarts."""

import os

from pyspark.sql import functions as F

from arrears.plans import summaries
from arrears.plans import wide as W
from arrears.sources import raw
from arrears.sources.tables import load_tables, read_raw_table
from arrears.streaming import jobs as J

from .conftest import data_path
from .helpers import rows_of


def _split_files(df, folder, parts):
    """Write ``df`` as ``parts`` single Parquet files, one per slice of a stable hash."""
    os.makedirs(folder, exist_ok=True)
    h = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    out = []
    for i in range(parts):
        tmp = f"{folder}/.w{i:03d}"
        df.where(h == i).coalesce(1).write.parquet(tmp)
        (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(f"{tmp}/{part}", f"{folder}/part-{i:03d}.parquet")
        out.append(f"{folder}/part-{i:03d}.parquet")
    return out


def test_browse_sums_stream_restart(spark, scratch):
    browse = load_tables(spark, data_path("odd"), ["browse_history"])["browse_history"]
    src = f"{scratch}/src"
    staged = _split_files(browse, f"{scratch}/staged", 4)
    os.makedirs(src)
    # First run sees two files, one per micro-batch.
    for p in staged[:2]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    J.run_browse_sums(spark, src, f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    # The rest arrives; the restarted query resumes from its checkpoint.
    for p in staged[2:]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    got = J.run_browse_sums(spark, src, f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    # A third run with nothing new changes nothing.
    again = J.run_browse_sums(spark, src, f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    expected = rows_of(summaries.browse_sums_of(browse))
    assert rows_of(got) == expected
    assert rows_of(again) == expected


def test_bill_summary_stream_in_batches(spark, scratch):
    bill = load_tables(spark, data_path("odd"), ["bill_detail"])["bill_detail"]
    _split_files(bill, f"{scratch}/src", 3)
    got = J.run_bill_summaries(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    assert rows_of(got) == rows_of(summaries.bill_floored_max_of(bill))


def test_label_join_any_arrival_order(spark, scratch):
    t = load_tables(spark, data_path("odd"), ["overdue", "browse_history"])
    _split_files(t["overdue"], f"{scratch}/labels", 2)
    _split_files(t["browse_history"], f"{scratch}/browse", 3)
    got = J.run_label_join(spark, f"{scratch}/labels", f"{scratch}/browse", f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    sums = summaries.browse_sums_of(t["browse_history"]).select("userid", "browse_rows", "browse_data")
    expected = t["overdue"].select("userid", "label").distinct().join(sums, "userid")
    assert rows_of(got.select("userid", "label", "browse_rows", "browse_data")) == rows_of(expected.select("userid", "label", "browse_rows", "browse_data"))


def test_wide_stream_quarantines_once(spark, scratch):
    lines = read_raw_table(spark, data_path("odd") + "/raw_records.parquet")
    staged = _split_files(lines, f"{scratch}/staged", 3)
    src = f"{scratch}/src"
    os.makedirs(src)
    os.rename(staged[0], f"{src}/a.parquet")
    J.run_wide_from_raw(spark, src, f"{scratch}/table", f"{scratch}/q", f"{scratch}/ck", files_per_batch=1)
    for i, p in enumerate(staged[1:]):
        os.rename(p, f"{src}/b{i}.parquet")
    got = J.run_wide_from_raw(spark, src, f"{scratch}/table", f"{scratch}/q", f"{scratch}/ck", files_per_batch=1)
    checked = raw.checked_records(raw.split_records(lines))
    assert rows_of(got) == rows_of(W.wide_from_records(checked))
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert rows_of(quarantined) == rows_of(raw.rejects(checked))

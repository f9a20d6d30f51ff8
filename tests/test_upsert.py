"""Batch upserts reach the all-at-once summary, and re-applying a batch changes nothing."""

import pytest
from pyspark.sql import functions as F

from arrears.plans import upsert as U
from arrears.sources.tables import load_tables
from arrears.streaming.keyed_table import upsert

from .conftest import data_path
from .helpers import rows_of


def test_batches_equal_whole_and_reapply_is_noop(spark, scratch):
    t = load_tables(spark, data_path("odd"), ["bill_detail", "browse_history"])
    bill, browse = t["bill_detail"], t["browse_history"]
    path = f"{scratch}/summary"
    assert U.apply_batch(spark, path, "train", bill.where(F.col("split") == "train"), browse.where(F.col("split") == "train"))
    assert U.apply_batch(spark, path, "test", bill.where(F.col("split") == "test"), browse.where(F.col("split") == "test"))
    after = rows_of(U.current_summaries(spark, path))
    assert not U.apply_batch(spark, path, "test", bill.where(F.col("split") == "test"), browse.where(F.col("split") == "test"))
    assert rows_of(U.current_summaries(spark, path)) == after
    whole = f"{scratch}/whole"
    U.apply_batch(spark, whole, "all", bill, browse)
    assert rows_of(U.current_summaries(spark, whole)) == after


@pytest.mark.parametrize("stopped", ["staged", "written"])
@pytest.mark.parametrize("next_batch", ["second", "third"])
def test_an_interrupted_batch_loses_nothing(spark, scratch, stopped, next_batch):
    """The second of three batches stops; then it is run again, or the third comes first."""
    t = load_tables(spark, data_path("odd"), ["bill_detail", "browse_history"])
    third = F.pmod(F.xxhash64("userid", "split"), F.lit(3))  # users of both splits are in several batches
    batches = {n: [t[s].where(third == i) for s in ("bill_detail", "browse_history")] for i, n in enumerate(["first", "second", "third"])}
    batches["third"] = [b.unionByName(t[s].where((third == 1) & (F.col("userid") % 2 == 0))) for b, s in zip(batches["third"], t)]
    whole, path = f"{scratch}/whole", f"{scratch}/summary"
    for name, rows in batches.items():
        assert U.apply_batch(spark, whole, name, *rows)
    U.apply_batch(spark, path, "first", *batches["first"])
    U.stage_batch(spark, path, "second", 2, *batches["second"])
    if stopped == "written":
        upsert(spark.read.schema(U.PARTIAL_SCHEMA).parquet(f"{path}/_staged/batch=second"), f"{path}/table", 2)
    assert U.apply_batch(spark, path, next_batch, *batches[next_batch])
    assert U.apply_batch(spark, path, "third", *batches["third"]) == (next_batch == "second")
    assert not U.apply_batch(spark, path, "second", *batches["second"])
    assert rows_of(U.current_summaries(spark, path)) == rows_of(U.current_summaries(spark, whole))

"""Readers and writers: text directories, strict CSV, result files."""

import os

from arrears.sources import raw
from arrears.sources.tables import read_csv_table

from . import golden


def test_scan_sources_numbers_lines_across_splits(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    expected = []
    for name, n in (("bill_detail_train_000.txt", 3000), ("browse_history_test_000.txt", 1700)):
        with open(f"{folder}/{name}", "w") as fh:
            for i in range(n):
                line = f"{i},{i * 3},{i % 7},1"
                fh.write(line + "\n")
                expected.append((name, i + 1, line))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = raw.scan_sources(spark, folder)
        rows = sorted((r.file_name, r.line_no, r.line) for r in got.collect())
        parts = got.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == sorted(expected)
    assert parts > 2


def test_csv_table_reader(spark, scratch):
    path = f"{scratch}/b"
    spark.createDataFrame([(x,) for x in golden.FILES["browse_history_train.txt"]], "value string").write.text(path)
    df = read_csv_table(spark, path, "browse_history", split="train")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 90, 100, 1, "train"), (1, 95, 50, 4, "train"), (10, 80, 7, 2, "train")]

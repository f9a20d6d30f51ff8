from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from arrears.llm.hash_tree import even_tree, grown, shard_documents, shard_of, shard_rows
from tests.conftest import data_path


def _places(spark, tree, n=4000):
    rows = spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()
    return {r["id"]: r["shard"] for r in rows}


def test_weights_set_the_shares(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"s": {2: 4.0, 3: 0.0}}}
    counts = Counter(_places(spark, tree, 8000).values())
    assert set(counts) == {0, 1, 2}
    assert counts[1] == pytest.approx(3000, rel=0.1) and counts[2] == pytest.approx(4000, rel=0.1)


def test_a_new_weight_moves_rows_only_into_or_out_of_its_subtree(spark):
    before = even_tree(8)
    after = even_tree(8)
    after["region1"]["rack3"][7] = 2.0
    old, new = _places(spark, before), _places(spark, after)
    moved = [(old[i], new[i]) for i in old if old[i] != new[i]]
    assert moved
    # Rack 3 holds shards 6 and 7; nothing moves between shards outside region 1.
    assert all(b in (6, 7) or a in (6, 7) for a, b in moved if {a, b} <= {4, 5, 6, 7})
    assert not [m for m in moved if set(m) <= {0, 1, 2, 3}]
    assert all(b > 3 for a, b in moved)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    old, new = _places(spark, even_tree(5)), _places(spark, grown(even_tree(5), 5))
    moved = {new[i] for i in old if old[i] != new[i]}
    assert moved == {5}
    assert Counter(new.values())[5] == pytest.approx(4000 / 6, rel=0.2)


def test_slots_have_no_gaps_and_odd_rows_are_kept(spark):
    rows = [(None, "x", 1), (None, None, 2), (3, "", 3), (3, "", 3), (4, "long " * 50_000, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumnRenamed("slot", "_block")
    placed = shard_rows(df, "doc_id", even_tree(2)).collect()
    assert sorted(str(tuple(r[:3])) for r in placed) == sorted(map(str, rows))
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shard_rows(df.limit(0), "doc_id", even_tree(2)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents_are_placed(spark, scale):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect()}
    rows = shard_documents(spark, data_path(scale)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, crc32(raw))
        assert r["grown_shard"] in (r["shard"], 8)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
